-- uses: pairs_by_lead
SELECT obs_id, station_id, observed_time, seq, lead_seconds, forecast_speed, observed_speed,
    forecast_direction, observed_direction, forecast_ceiling_ft, observed_ceiling_ft
FROM pairs_by_lead
WHERE lead_hours = 0
