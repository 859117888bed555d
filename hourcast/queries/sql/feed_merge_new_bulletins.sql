-- uses: feed_ingest
WITH both_routes AS (
    SELECT line_id, min(seq) OVER same AS known_seq, min(line_id) OVER same AS first_line_id
    FROM (SELECT * FROM feed_ingest WHERE status = 'ok' UNION ALL BY NAME SELECT * FROM bulletins)
    WINDOW same AS (PARTITION BY station_id, issue_time, forecast_valid_from, forecast_valid_to,
        wind_direction, wind_speed, cloud_coverage, bulletin_type)
)
SELECT line_id,
    CASE
        WHEN known_seq IS NOT NULL THEN 'known'
        WHEN line_id = first_line_id THEN 'inserted'
        ELSE 'repeat'
    END AS action,
    known_seq, first_line_id
FROM both_routes
WHERE line_id IS NOT NULL
