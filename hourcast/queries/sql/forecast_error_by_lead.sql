-- uses: pairs_by_lead
SELECT station_id, lead_hours, count(*) AS pair_count, avg(speed_error) AS speed_bias,
    avg(abs(speed_error)) AS speed_mae, sqrt(avg(speed_error::DOUBLE ** 2)) AS speed_rmse,
    avg(least(apart, 360 - apart)) AS direction_mae
FROM (
    SELECT *,
        CASE WHEN forecast_direction BETWEEN 0 AND 360 AND observed_direction BETWEEN 0 AND 360
            THEN abs(forecast_direction - observed_direction) END AS apart
    FROM pairs_by_lead
    WHERE speed_error IS NOT NULL
)
GROUP BY station_id, lead_hours
