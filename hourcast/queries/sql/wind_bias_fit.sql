-- uses: forecast_observation_pairs
SELECT station_id, count(*) AS pair_count,
    CASE WHEN count(*) >= 30 AND count(DISTINCT x) > 1
        THEN covar_pop(x, y) / var_pop(x) END AS slope,
    avg(y) - slope * avg(x) AS intercept, sqrt(avg((x - y) ** 2)) AS raw_rmse
FROM (
    SELECT station_id, forecast_speed::DOUBLE AS x, observed_speed::DOUBLE AS y
    FROM forecast_observation_pairs
)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY station_id
