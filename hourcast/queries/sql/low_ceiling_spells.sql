-- uses: clock_winners
SELECT station_id, min(hour_label) AS first_hour, max(hour_label) AS last_hour,
    count(*) AS hour_count, min(ceiling_ft) AS min_ceiling_ft, max(wind_speed) AS max_wind_speed,
    count(DISTINCT seq) AS bulletin_count
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY hour)) AS run
    FROM clock_winners
    WHERE ceiling_ft < 1000
)
GROUP BY station_id, run
