-- uses: clock_hours, clock_winners
SELECT station_id, hour_label, known.seq, known.wind_direction, known.wind_speed, known.ceiling_ft,
    known.seq != final.seq AS revised
FROM clock_hours known JOIN clock_winners final USING (station_id, hour_label)
WHERE known.received_at <= known.hour - INTERVAL 6 HOUR
QUALIFY row_number() OVER (
    PARTITION BY station_id, hour_label
    ORDER BY known.issue_time DESC NULLS LAST, known.seq DESC) = 1
