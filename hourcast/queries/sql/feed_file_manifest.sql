-- uses: feed_ingest, time_values
SELECT file_name, count(*) FILTER (status = 'ok') AS ok_lines,
    count(*) FILTER (status = 'corrupt') AS corrupt_lines,
    count(DISTINCT station_id) AS station_count,
    min(instant) AS first_issue, max(instant) AS last_issue
FROM feed_ingest LEFT JOIN time_values ON text = issue_time
WHERE status != 'blank'
GROUP BY file_name
