-- uses: clock_winners, cloud_layers
WITH towering AS (
    SELECT seq, bool_or(cloud_type = 'CB') AS has_cb,
        min(base_height) FILTER (base_height >= 0) AS base
    FROM cloud_layers
    WHERE cloud_type IN ('CB', 'TCU')
    GROUP BY seq
)
SELECT station_id, min(hour_label) AS first_hour, max(hour_label) AS last_hour,
    count(*) AS hour_count, count(*) FILTER (has_cb) AS cumulonimbus_hours,
    min(base) AS min_base_height, max(wind_speed) AS max_wind_speed
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY hour)) AS run
    FROM clock_winners JOIN towering USING (seq)
)
GROUP BY station_id, run
