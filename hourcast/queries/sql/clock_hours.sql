-- One row per usable bulletin with a station and whole clock hour.
-- uses: facts
SELECT *, hour::VARCHAR AS hour_label, strftime(hour, '%Y-%m') AS year_month
FROM (
    SELECT *,
        unnest(generate_series(date_trunc('hour', valid_from), valid_to, INTERVAL 1 HOUR)) AS hour
    FROM facts
    WHERE usable AND station_id IS NOT NULL
)
