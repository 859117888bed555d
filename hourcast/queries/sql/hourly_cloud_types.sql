-- uses: hour_winners, cloud_layers
SELECT hour_label, cloud_type, count(*) AS layer_count, max(cover) AS max_cover,
    min(base_height) AS min_base_height, avg(base_height) AS avg_base_height
FROM hour_winners JOIN cloud_layers USING (seq)
GROUP BY hour_label, cloud_type
