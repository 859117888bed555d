-- uses: station_winners
SELECT station_id, hour_label, average_wind_speed, most_common_wind_direction,
    maximum_cloud_coverage, average_cloud_base_height
FROM station_winners
