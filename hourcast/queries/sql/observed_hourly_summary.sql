-- uses: time_values, direction_values, speed_values, cloud_values
WITH standing AS (
    SELECT station_id, date_trunc('hour', t.instant)::VARCHAR AS hour_label,
        s.knots, d.degrees, c.max_cover, c.base_sum, c.base_count
    FROM observations o
    JOIN time_values t ON t.text = o.observed_time
    LEFT JOIN direction_values d ON d.text = o.wind_direction
    LEFT JOIN speed_values s ON s.text = o.wind_speed
    LEFT JOIN cloud_values c ON c.text = o.cloud_coverage
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, t.instant ORDER BY received_at DESC, obs_id DESC) = 1
), voted AS (
    SELECT *, count(degrees) OVER (PARTITION BY station_id, hour_label, degrees) AS n FROM standing
)
SELECT station_id, hour_label, count(*) AS report_count,
    avg(knots)::DECIMAL(18, 12)::DECIMAL(7, 5)::DECIMAL(3, 1) AS avg_wind_speed,
    first(degrees ORDER BY n DESC, degrees) AS common_direction, max(max_cover) AS max_cover,
    (sum(base_sum) // nullif(sum(base_count), 0))::BIGINT AS avg_base_height
FROM voted
GROUP BY station_id, hour_label
