-- uses: pairs_by_lead
SELECT obs_id, station_id, observed_time, seq, forecast_speed, observed_speed, speed_error
FROM pairs_by_lead
WHERE lead_hours = 0 AND abs(speed_error) >= 10
