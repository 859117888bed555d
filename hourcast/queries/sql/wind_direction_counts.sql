-- uses: grid_hours
SELECT hour_label,
    row_number() OVER (
        PARTITION BY hour_label ORDER BY count(wind_direction) DESC, wind_direction
    )::INT AS direction_rank,
    wind_direction, count(wind_direction) AS direction_count
FROM grid_hours
GROUP BY hour_label, wind_direction
