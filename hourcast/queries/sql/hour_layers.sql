-- uses: hour_winners, cloud_layers
SELECT hour_label, coalesce(layer_no, 0) AS layer_no, year_month, seq, station_id, issue_time,
    wind_direction, wind_speed, bulletin_type, cover, base_height, cloud_type
FROM hour_winners LEFT JOIN cloud_layers USING (seq)
