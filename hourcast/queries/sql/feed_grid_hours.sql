-- One row per usable bulletin of the feed and hour, counted from the start of its validity.
-- uses: facts_by_route
SELECT *, hour::VARCHAR AS hour_label
FROM (
    SELECT *, unnest(generate_series(valid_from, valid_to, INTERVAL 1 HOUR)) AS hour
    FROM facts_by_route
    WHERE route = 'feed' AND usable
)
