-- uses: feed_ingest
WITH members AS (
    SELECT file_name, landed_at, raw_line, unnest(json_keys(raw_line)) AS key_name
    FROM (SELECT DISTINCT * FROM feed_lines)
    WHERE line_id IN (SELECT line_id FROM feed_ingest WHERE status = 'ok')
), kinds AS (
    SELECT *, lower(json_type(raw_line, '/' || key_name)) AS json_kind,
        CASE
            WHEN json_kind = 'varchar' THEN 'string'
            WHEN json_kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE json_kind
        END AS value_kind
    FROM members
)
SELECT key_name, value_kind, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
    min(landed_at)::DATE AS first_seen, max(landed_at)::DATE AS last_seen,
    value_kind IN ('string', 'null') AND key_name IN (
        'stationId', 'issueTime', 'forecastValidFrom', 'forecastValidTo',
        'windDirection', 'windSpeed', 'cloudCoverage', 'type') AS conforms
FROM kinds
GROUP BY key_name, value_kind
