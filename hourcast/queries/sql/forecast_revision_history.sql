-- uses: clock_hours
SELECT station_id, hour_label, (row_number() OVER by_issue)::INT AS version_no, seq, issue_time,
    lead(issue_time) OVER by_issue AS superseded_at, wind_speed, wind_direction,
    wind_speed - lag(wind_speed) OVER by_issue AS speed_change
FROM (
    SELECT * FROM clock_hours
    WHERE issue_time IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY station_id, hour, issue_time)
)
WINDOW by_issue AS (PARTITION BY station_id, hour ORDER BY issue_time)
