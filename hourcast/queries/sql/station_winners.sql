-- uses: grid_hours
SELECT *
FROM grid_hours
WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, hour ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
