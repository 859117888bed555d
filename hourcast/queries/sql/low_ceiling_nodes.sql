-- The station hours that weather systems are made of, with their cells.
-- uses: clock_winners
SELECT hour, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, station_id
FROM clock_winners JOIN stations USING (station_id)
WHERE ceiling_ft < 1000 AND abs(latitude) <= 90 AND abs(longitude) <= 180
