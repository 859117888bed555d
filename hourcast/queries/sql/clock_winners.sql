-- uses: clock_hours
SELECT *
FROM clock_hours
QUALIFY row_number() OVER (
    PARTITION BY station_id, hour ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
