-- uses: clock_winners
WITH levelled AS (
    SELECT level, if(level LIKE 'region%', region_name, NULL) AS region_name,
        if(level LIKE '%month', year_month, NULL) AS year_month,
        station_id, wind_speed, wind_direction, max_cover
    FROM (
        SELECT *, unnest(['region_month', 'region', 'month', 'total']) AS level
        FROM clock_winners LEFT JOIN stations USING (station_id)
    )
), voted AS (
    SELECT *, count(wind_direction) OVER (
        PARTITION BY level, region_name, year_month, wind_direction) AS n
    FROM levelled
)
SELECT level, region_name, year_month, count(*) AS hour_count,
    count(DISTINCT station_id) AS station_count, avg(wind_speed) AS mean_wind_speed,
    first(wind_direction ORDER BY n DESC, wind_direction) AS common_direction,
    max(max_cover) AS max_cover
FROM voted
GROUP BY level, region_name, year_month
