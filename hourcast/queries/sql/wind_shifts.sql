-- uses: clock_winners
WITH steps AS (
    SELECT b.station_id, b.hour_label, b.wind_speed - a.wind_speed AS speed_change,
        CASE WHEN a.wind_direction BETWEEN 0 AND 360 AND b.wind_direction BETWEEN 0 AND 360
            THEN abs(a.wind_direction - b.wind_direction) END AS apart,
        least(apart, 360 - apart) AS turn_degrees,
        coalesce(abs(speed_change) >= 10, false) AS by_speed,
        coalesce(turn_degrees >= 60 AND (a.wind_speed >= 10 OR b.wind_speed >= 10), false)
            AS by_turn
    FROM clock_winners a
    JOIN clock_winners b ON a.station_id = b.station_id AND b.hour = a.hour + INTERVAL 1 HOUR
)
SELECT station_id, hour_label, speed_change, turn_degrees,
    CASE WHEN NOT by_turn THEN 'speed' WHEN NOT by_speed THEN 'direction' ELSE 'both' END
        AS shift_kind
FROM steps
WHERE by_speed OR by_turn
