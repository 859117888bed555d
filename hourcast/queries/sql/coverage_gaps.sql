-- uses: clock_winners
SELECT station_id, (hour + INTERVAL 1 HOUR)::VARCHAR AS first_missing,
    (lead(hour) OVER in_order - INTERVAL 1 HOUR)::VARCHAR AS last_missing,
    date_diff('hour', hour, lead(hour) OVER in_order) - 1 AS missing_hours,
    seq AS seq_before, lead(seq) OVER in_order AS seq_after
FROM clock_winners
WINDOW in_order AS (PARTITION BY station_id ORDER BY hour)
QUALIFY missing_hours > 0
