-- uses: grid_hours
WITH newest AS (
    SELECT station_id, hour_label, seq, [average_wind_speed, most_common_wind_direction,
        maximum_cloud_coverage::DOUBLE, average_cloud_base_height]::VARCHAR AS outcome
    FROM grid_hours
    WHERE station_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY station_id, hour ORDER BY issue_time DESC NULLS LAST) = 1
), compared AS (
    SELECT *, arg_max(outcome, seq) OVER (PARTITION BY station_id, hour_label) AS published
    FROM newest
)
SELECT station_id, hour_label, count(*) AS tied_count, count(DISTINCT outcome) AS outcome_count,
    max(seq) AS winner_seq, max(seq) FILTER (outcome != published) AS rival_seq
FROM compared
GROUP BY station_id, hour_label
HAVING outcome_count > 1
