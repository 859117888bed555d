-- Every report with the bulletin that was in force 0, 6, 12 and 24 hours before it.
-- uses: clock_hours, time_values, direction_values, speed_values, cloud_values
WITH reports AS (
    SELECT DISTINCT obs_id, station_id, t.instant AS observed_time, s.knots AS observed_speed,
        d.degrees AS observed_direction, c.ceiling_ft AS observed_ceiling_ft,
        c.text IS NOT NULL AS sky_readable, unnest([0, 6, 12, 24]) AS lead_hours
    FROM observations o
    JOIN time_values t ON t.text = o.observed_time
    LEFT JOIN direction_values d ON d.text = o.wind_direction
    LEFT JOIN speed_values s ON s.text = o.wind_speed
    LEFT JOIN cloud_values c ON c.text = o.cloud_coverage
    WHERE station_id IS NOT NULL
)
SELECT r.*, f.seq, date_diff('second', f.issue_time, r.observed_time) AS lead_seconds,
    f.wind_speed AS forecast_speed, f.wind_direction AS forecast_direction,
    f.ceiling_ft AS forecast_ceiling_ft, f.wind_speed - r.observed_speed AS speed_error,
    f.clouds_readable AND r.sky_readable AS both_readable
FROM reports r
LEFT JOIN clock_hours f ON f.station_id = r.station_id
    AND f.hour = date_trunc('hour', r.observed_time)
    AND f.issue_time <= r.observed_time - to_hours(r.lead_hours)
QUALIFY row_number() OVER (
    PARTITION BY obs_id, lead_hours ORDER BY f.issue_time DESC, f.seq DESC) = 1
