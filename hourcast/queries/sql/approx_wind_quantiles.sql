-- uses: grid_hours
SELECT station_id, year_month, len(speeds) AS value_count,
    speeds[ceil(value_count * 0.5)::BIGINT] AS p50,
    speeds[ceil(value_count * 0.9)::BIGINT] AS p90,
    speeds[ceil(value_count * 0.99)::BIGINT] AS p99
FROM (
    SELECT station_id, year_month, list(wind_speed ORDER BY wind_speed) AS speeds
    FROM grid_hours
    WHERE station_id IS NOT NULL AND wind_speed IS NOT NULL
    GROUP BY ALL
)
