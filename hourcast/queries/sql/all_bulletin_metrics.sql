-- uses: grid_hours, wind_direction_counts
SELECT hour_label, count(*) AS bulletin_count,
    avg(wind_speed)::DECIMAL(18, 12)::DECIMAL(7, 5)::DECIMAL(3, 1) AS avg_wind_speed,
    any_value(top.wind_direction) AS common_direction, max(max_cover) AS max_cover,
    sum(base_sum) / sum(base_count) AS avg_base_height
FROM grid_hours JOIN wind_direction_counts top USING (hour_label)
WHERE direction_rank = 1
GROUP BY hour_label
