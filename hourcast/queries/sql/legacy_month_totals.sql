-- What compaction must leave unchanged.
SELECT hour_label[:7] AS year_month, count(*) AS row_count,
    count(DISTINCT (station_id, hour_label)) AS station_hours,
    sum(average_wind_speed)::DECIMAL(20, 1) AS speed_sum,
    sum(average_cloud_base_height)::BIGINT AS base_height_sum
FROM legacy_hours
GROUP BY year_month
