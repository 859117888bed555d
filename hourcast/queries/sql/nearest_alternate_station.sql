-- uses: clock_winners
WITH placed AS (
    SELECT station_id, hour_label, ceiling_ft, clouds_readable,
        radians(latitude) AS lat, radians(longitude) AS lon
    FROM clock_winners JOIN stations USING (station_id)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), nearest AS (
    SELECT a.station_id, hour_label, b.station_id AS alternate_id,
        b.ceiling_ft AS alternate_ceiling_ft,
        2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ^ 2
            + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) AS distance_km
    FROM placed a JOIN placed b USING (hour_label)
    WHERE a.ceiling_ft < 1000 AND b.clouds_readable AND coalesce(b.ceiling_ft >= 1000, true)
        AND round(distance_km * 1000) <= 200000
    QUALIFY row_number() OVER (
        PARTITION BY a.station_id, hour_label ORDER BY round(distance_km * 1000), alternate_id) = 1
)
SELECT station_id, hour_label, ceiling_ft, alternate_id, alternate_ceiling_ft, distance_km
FROM placed LEFT JOIN nearest USING (station_id, hour_label)
WHERE ceiling_ft < 1000
