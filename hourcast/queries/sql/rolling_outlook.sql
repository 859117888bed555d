-- uses: clock_winners
SELECT station_id, hour_label, count(*) OVER ahead AS hour_count,
    avg(wind_speed) OVER ahead AS mean_wind_speed, max(wind_speed) OVER ahead AS max_wind_speed,
    (min({'calmness': -wind_speed, 'label': hour_label})
        FILTER (wind_speed IS NOT NULL) OVER ahead).label AS peak_hour,
    min(ceiling_ft) OVER ahead AS min_ceiling_ft
FROM clock_winners
WINDOW ahead AS (
    PARTITION BY station_id ORDER BY hour RANGE BETWEEN CURRENT ROW AND INTERVAL 23 HOUR FOLLOWING)
