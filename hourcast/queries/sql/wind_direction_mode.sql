-- uses: grid_hours
SELECT station_id, hour_label,
    first(wind_direction ORDER BY n DESC, wind_direction) AS wind_direction,
    max(n) AS votes, sum(n)::BIGINT AS total_votes, count(*) FILTER (n > 0) AS distinct_directions
FROM (
    SELECT station_id, hour_label, wind_direction, count(wind_direction) AS n
    FROM grid_hours
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY station_id, hour_label
