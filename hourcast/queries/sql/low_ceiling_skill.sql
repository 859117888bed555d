-- uses: ceiling_outcomes
SELECT region_name, strftime(observed_time, '%Y-%m') AS year_month,
    count(*) FILTER (forecast_low AND observed_low) AS hits,
    count(*) FILTER (observed_low AND NOT forecast_low) AS misses,
    count(*) FILTER (forecast_low AND NOT observed_low) AS false_alarms,
    count(*) FILTER (NOT (forecast_low OR observed_low)) AS correct_negatives,
    hits / nullif(hits + misses, 0) AS detection_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
    hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM ceiling_outcomes LEFT JOIN stations USING (station_id)
GROUP BY region_name, year_month
