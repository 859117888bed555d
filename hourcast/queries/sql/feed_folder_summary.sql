-- uses: feed_grid_hours
SELECT hour_label, average_wind_speed, most_common_wind_direction,
    maximum_cloud_coverage, average_cloud_base_height
FROM feed_grid_hours
QUALIFY row_number() OVER (
    PARTITION BY hour ORDER BY issue_time DESC NULLS LAST, file_name DESC, seq DESC) = 1
