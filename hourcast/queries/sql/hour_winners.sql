-- uses: grid_hours
SELECT *, count(*) OVER (PARTITION BY hour) AS candidates
FROM grid_hours
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
