-- uses: forecast_revision_history
WITH series AS (
    SELECT station_id, hour_label, list(wind_speed ORDER BY version_no) AS speeds
    FROM forecast_revision_history
    WHERE wind_speed IS NOT NULL
    GROUP BY station_id, hour_label
    HAVING count(*) >= 3
), measured AS (
    SELECT *, list_sum([abs(speeds[i + 1] - speeds[i]) FOR i IN range(1, len(speeds))])
        - (list_max(speeds) - list_min(speeds)) AS detour
    FROM series
)
SELECT station_id, hour_label[:7] AS year_month, count(*) AS hour_count,
    count(*) FILTER (detour > 0) AS reversed_hours, avg(len(speeds)) AS mean_issues,
    avg(detour::DOUBLE / (len(speeds) - 2)) AS flip_flop_index
FROM measured
GROUP BY station_id, year_month
