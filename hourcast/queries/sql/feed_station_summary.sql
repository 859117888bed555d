-- uses: facts_by_route
SELECT station_id, hour::VARCHAR AS hour_label, average_wind_speed, most_common_wind_direction,
    maximum_cloud_coverage, average_cloud_base_height, seq AS line_id, file_name
FROM (
    SELECT *, unnest(generate_series(valid_from, valid_to, INTERVAL 1 HOUR)) AS hour
    FROM facts_by_route
    WHERE route = 'feed' AND usable AND station_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY station_id, hour ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
