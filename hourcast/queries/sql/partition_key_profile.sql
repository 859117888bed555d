-- uses: grid_hours
SELECT key_name, count(*) AS group_count, sum(n)::BIGINT AS total_rows, min(n) AS min_rows,
    median(n) AS median_rows, max(n) AS max_rows,
    first(value ORDER BY n DESC, value NULLS LAST) AS largest_key, max(n) / sum(n) AS largest_share
FROM (
    SELECT 'year_month' AS key_name, year_month AS value, count(*) AS n FROM grid_hours GROUP BY 2
    UNION ALL SELECT 'hour_label', hour_label, count(*) FROM grid_hours GROUP BY 2
    UNION ALL SELECT 'station_id', station_id, count(*) FROM grid_hours GROUP BY 2
)
GROUP BY key_name
