-- uses: clock_winners
SELECT station_id, min(hour_label) AS first_hour, max(hour_label) AS last_hour,
    count(*) AS hour_count, seq, wind_direction, wind_speed, ceiling_ft
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY seq ORDER BY hour)) AS run
    FROM clock_winners
)
GROUP BY station_id, run, seq, wind_direction, wind_speed, ceiling_ft
