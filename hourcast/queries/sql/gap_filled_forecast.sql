-- uses: clock_winners
SELECT station_id, (hour + to_hours(age))::VARCHAR AS hour_label, seq, wind_direction, wind_speed,
    ceiling_ft, age::INT AS hours_stale
FROM (
    SELECT *, lead(hour) OVER (PARTITION BY station_id ORDER BY hour) AS next_hour,
        unnest(range(7)) AS age
    FROM clock_winners
)
WHERE age = 0 OR hour + to_hours(age) < next_hour
