-- uses: feed_ingest, facts_by_route
SELECT line.file_name, count(*) FILTER (usable) AS accepted_lines,
    count(*) FILTER (NOT usable) AS unusable_lines,
    count(*) FILTER (status = 'corrupt') AS corrupt_lines,
    count(*) FILTER (status = 'blank') AS blank_lines
FROM feed_ingest line LEFT JOIN facts_by_route ON route = 'feed' AND seq = line_id
GROUP BY line.file_name
