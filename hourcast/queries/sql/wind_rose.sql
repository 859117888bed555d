-- uses: clock_winners
SELECT station_id, (round(wind_direction / 30)::INT % 12) * 30 AS sector,
    list_max([band FOR band IN [0, 5, 10, 20, 30] IF band <= wind_speed]) AS speed_band,
    count(*) AS hour_count, count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share
FROM clock_winners
WHERE wind_direction BETWEEN 0 AND 360 AND wind_speed >= 0
GROUP BY station_id, sector, speed_band
