-- uses: grid_hours
SELECT seq, hour_label, station_id, year_month FROM grid_hours
