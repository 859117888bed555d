-- The bulletins of the store and of the feed, typed and measured.
-- uses: feed_ingest, time_values, direction_values, speed_values, cloud_values
SELECT b.route, b.seq, b.station_id, b.bulletin_type, b.cloud_coverage, b.received_at, b.file_name,
    issued.instant AS issue_time, starts.instant AS valid_from, ends.instant AS valid_to,
    coalesce(valid_to BETWEEN valid_from AND valid_from + INTERVAL 384 HOUR, false) AS usable,
    d.degrees AS wind_direction, s.knots AS wind_speed,
    c.text IS NOT NULL AS clouds_readable, coalesce(c.layer_count, 0) AS layer_count,
    c.max_cover, c.ceiling_ft, c.base_sum, c.base_count,
    s.knots AS average_wind_speed,
    d.degrees AS most_common_wind_direction,
    c.max_cover::FLOAT AS maximum_cloud_coverage,
    TRY_CAST(c.base_sum // nullif(c.base_count, 0) AS INT) AS average_cloud_base_height
FROM (
    SELECT 'store' AS route, * FROM bulletins
    UNION ALL BY NAME
    SELECT 'feed' AS route, line_id AS seq, * FROM feed_ingest WHERE status = 'ok'
) b
LEFT JOIN time_values issued ON issued.text = b.issue_time
LEFT JOIN time_values starts ON starts.text = b.forecast_valid_from
LEFT JOIN time_values ends ON ends.text = b.forecast_valid_to
LEFT JOIN direction_values d ON d.text = b.wind_direction
LEFT JOIN speed_values s ON s.text = b.wind_speed
LEFT JOIN cloud_values c ON c.text = b.cloud_coverage
