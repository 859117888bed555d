-- uses: grid_hours
SELECT strftime(received_at, '%Y-%m') AS run_month,
    hour_label, average_wind_speed, most_common_wind_direction,
    maximum_cloud_coverage, average_cloud_base_height
FROM grid_hours
QUALIFY row_number() OVER (
    PARTITION BY run_month, hour ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
