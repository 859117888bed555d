-- uses: grid_hours, station_winners
SELECT station_id, hour_label, average_wind_speed, most_common_wind_direction,
    maximum_cloud_coverage, average_cloud_base_height, seq,
    CASE
        WHEN received_at < '2024-11-10' THEN 'kept'
        WHEN first_received < '2024-11-10' THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM station_winners
JOIN (
    SELECT station_id, hour_label, min(received_at) AS first_received FROM grid_hours GROUP BY ALL
) USING (station_id, hour_label)
