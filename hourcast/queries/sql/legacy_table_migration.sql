SELECT station_id, hour_label, average_wind_speed, most_common_wind_direction,
    maximum_cloud_coverage, average_cloud_base_height, run_id,
    count(*) OVER (PARTITION BY station_id, hour_label) - 1 AS rows_dropped
FROM legacy_hours
QUALIFY row_number() OVER (PARTITION BY station_id, hour_label ORDER BY run_id DESC) = 1
