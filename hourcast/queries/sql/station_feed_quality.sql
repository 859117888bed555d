-- uses: facts
WITH senders AS (
    SELECT b.station_id, count(*) AS sent, count(*) FILTER (NOT usable) AS unusable,
        count(DISTINCT (b.issue_time, b.forecast_valid_from, b.forecast_valid_to, b.wind_direction,
            b.wind_speed, b.cloud_coverage, b.bulletin_type)) AS different,
        count(*) FILTER (epoch(f.received_at - f.issue_time) > 3600) AS late,
        median(epoch(f.received_at - f.issue_time)) AS median_delay_s
    FROM bulletins b JOIN facts f USING (seq)
    WHERE b.station_id IS NOT NULL
    GROUP BY ALL
)
SELECT station_id,
    CASE
        WHEN sent IS NULL THEN 'silent'
        WHEN stations.station_id IS NULL THEN 'unregistered'
        ELSE 'active'
    END AS status,
    coalesce(sent, 0) AS bulletin_count, coalesce(unusable, 0) AS unusable_count,
    coalesce(sent - different, 0) AS resend_count, coalesce(late, 0) AS late_count, median_delay_s
FROM senders FULL JOIN stations USING (station_id)
