-- uses: station_winners
SELECT station_id, hour_label, average_wind_speed, most_common_wind_direction,
    maximum_cloud_coverage, average_cloud_base_height,
    if(hour >= '2024-11-01', bulletin_type, NULL) AS bulletin_type,
    if(hour >= '2024-11-01', layer_count, NULL) AS layer_count
FROM station_winners
