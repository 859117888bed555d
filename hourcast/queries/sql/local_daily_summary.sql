-- uses: clock_winners
WITH zoned AS (
    SELECT clock_winners.*, coalesce(known.name, 'UTC') AS zone_used,
        timezone(zone_used, timezone('UTC', hour))::DATE AS local_date
    FROM clock_winners
    LEFT JOIN stations USING (station_id)
    LEFT JOIN pg_timezone_names() known ON known.name = time_zone AND known.name LIKE '%/%'
), voted AS (
    SELECT *, count(wind_direction) OVER (PARTITION BY station_id, local_date, wind_direction) AS n
    FROM zoned
)
SELECT station_id, local_date, zone_used, count(*) AS hour_count,
    avg(wind_speed) AS mean_wind_speed, max(wind_speed) AS max_wind_speed,
    first(wind_direction ORDER BY n DESC, wind_direction) AS common_direction,
    max(max_cover) AS max_cover, min(ceiling_ft) AS min_ceiling_ft
FROM voted
GROUP BY station_id, local_date, zone_used
