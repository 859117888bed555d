-- uses: grid_hours
SELECT level, period, count(*) AS spine_rows, count(DISTINCT station_id) AS stations,
    count(DISTINCT (station_id, hour)) AS station_hours
FROM (
    SELECT station_id, hour, unnest(['day', 'month', 'total']) AS level,
        unnest([hour_label[:10], year_month, 'all']) AS period
    FROM grid_hours
    WHERE station_id IS NOT NULL
)
GROUP BY level, period
