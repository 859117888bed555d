WITH checked AS (
    SELECT DISTINCT line_id, file_name, raw_line,
        CASE
            WHEN regexp_full_match(coalesce(raw_line, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN 'ok'
            ELSE 'corrupt'
        END AS status,
        CASE WHEN status = 'ok' THEN TRY_CAST(raw_line AS JSON) END AS doc
    FROM feed_lines
)
SELECT line_id, file_name, status,
    doc ->> 'stationId' AS station_id,
    doc ->> 'issueTime' AS issue_time,
    doc ->> 'forecastValidFrom' AS forecast_valid_from,
    doc ->> 'forecastValidTo' AS forecast_valid_to,
    doc ->> 'windDirection' AS wind_direction,
    doc ->> 'windSpeed' AS wind_speed,
    doc ->> 'cloudCoverage' AS cloud_coverage,
    doc ->> 'type' AS bulletin_type
FROM checked
