-- Whether the ceiling was low in the forecast and in fact, where both can be read.
-- uses: pairs_by_lead
SELECT obs_id, station_id, observed_time,
    coalesce(forecast_ceiling_ft < 1000, false) AS forecast_low,
    coalesce(observed_ceiling_ft < 1000, false) AS observed_low
FROM pairs_by_lead
WHERE lead_hours = 0 AND both_readable
