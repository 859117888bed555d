-- One row per usable bulletin and hour, counted from the start of its validity.
-- uses: facts
SELECT *, hour::VARCHAR AS hour_label, strftime(hour, '%Y-%m') AS year_month
FROM (
    SELECT *, unnest(generate_series(valid_from, valid_to, INTERVAL 1 HOUR)) AS hour
    FROM facts
    WHERE usable
)
