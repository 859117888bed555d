-- The raw texts of all three inputs, so that each spelling is read in one place.
-- uses: feed_ingest
SELECT [issue_time, forecast_valid_from, forecast_valid_to] AS times,
    wind_direction, wind_speed, cloud_coverage
FROM (SELECT * FROM bulletins UNION ALL BY NAME SELECT * FROM feed_ingest)
UNION ALL
SELECT [observed_time], wind_direction, wind_speed, cloud_coverage FROM observations
