-- uses: grid_hours, station_winners
WITH remaining AS (
    SELECT *
    FROM grid_hours
    WHERE issue_time IS NULL OR issue_time <= received_at
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
)
SELECT station_id, hour_label, r.average_wind_speed, r.most_common_wind_direction,
    r.maximum_cloud_coverage, r.average_cloud_base_height, r.seq,
    nullif(w.seq, r.seq) AS withdrawn_seq,
    CASE WHEN w.seq = r.seq THEN 'kept' WHEN r.seq IS NULL THEN 'deleted' ELSE 'replaced' END
        AS change
FROM station_winners w LEFT JOIN remaining r USING (station_id, hour_label)
