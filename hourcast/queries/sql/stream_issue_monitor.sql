-- uses: facts
SELECT region_name,
    (time_bucket(INTERVAL 3 HOUR, issue_time) - to_hours(back))::VARCHAR AS period_start,
    count(*) AS bulletin_count,
    count(*) FILTER (received_at > issue_time + INTERVAL 1 HOUR) AS late_count,
    count(*) FILTER (NOT usable) AS unusable_count, max(wind_speed) AS max_wind_speed
FROM (SELECT *, unnest([0, 3]) AS back FROM facts WHERE issue_time IS NOT NULL)
LEFT JOIN stations USING (station_id)
GROUP BY region_name, period_start
