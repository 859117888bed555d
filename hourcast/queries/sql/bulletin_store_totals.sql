-- What the bulletin table holds after each of two appends.
SELECT round_no, count(seq) AS row_count, count(DISTINCT seq) AS seq_count,
    coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT AS null_texts,
    coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_length
FROM (VALUES (1), (2)) appends (round_no)
LEFT JOIN (
    SELECT seq, if(received_at < '2024-11-10', 1, 2) AS appended_in,
        [station_id, issue_time, forecast_valid_from, forecast_valid_to, wind_direction, wind_speed,
            cloud_coverage, bulletin_type] AS texts
    FROM bulletins
) ON appended_in <= round_no
GROUP BY round_no
