-- uses: station_winners
SELECT station_id, hour::DATE AS forecast_date, count(*)::INT AS hour_count,
    list({
        'hour_label': hour_label, 'wind_speed': wind_speed, 'wind_direction': wind_direction,
        'max_cover': maximum_cloud_coverage, 'avg_base_height': average_cloud_base_height
    } ORDER BY hour) AS hours
FROM station_winners
GROUP BY station_id, forecast_date
