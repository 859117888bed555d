-- The points by which stations are clustered into wind regimes.
-- uses: clock_winners
SELECT station_id,
    avg((wind_direction NOT BETWEEN 45 AND 314)::INT) AS north_share,
    avg((wind_direction BETWEEN 45 AND 134)::INT) AS east_share,
    avg((wind_direction BETWEEN 135 AND 224)::INT) AS south_share,
    avg((wind_direction BETWEEN 225 AND 314)::INT) AS west_share,
    avg(wind_speed) AS mean_speed
FROM clock_winners
WHERE wind_direction BETWEEN 0 AND 360 AND wind_speed >= 0
GROUP BY station_id
