-- uses: clock_winners
SELECT region_name, hour_label, count(*) AS station_count,
    avg(wind_speed)::DECIMAL(18, 12)::DECIMAL(7, 5)::DECIMAL(3, 1) AS avg_wind_speed,
    first(wind_direction ORDER BY n DESC, wind_direction) AS common_direction,
    max(max_cover) AS max_cover,
    (sum(base_sum) // nullif(sum(base_count), 0))::BIGINT AS avg_base_height
FROM (
    SELECT *, count(wind_direction) OVER (PARTITION BY region_name, hour, wind_direction) AS n
    FROM clock_winners LEFT JOIN stations USING (station_id)
)
GROUP BY region_name, hour_label
