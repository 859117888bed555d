-- uses: legacy_table_migration, station_hourly_summary
WITH stored AS (SELECT * EXCLUDE (run_id, rows_dropped) FROM legacy_table_migration),
fresh AS (SELECT * FROM station_hourly_summary)
SELECT *, 'kept' AS change FROM stored ANTI JOIN fresh USING (station_id, hour_label)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN stored USING (station_id, hour_label)
UNION ALL
SELECT *, 'unchanged' FROM (SELECT * FROM fresh INTERSECT SELECT * FROM stored)
UNION ALL
SELECT *, 'updated'
FROM (SELECT * FROM fresh EXCEPT SELECT * FROM stored)
SEMI JOIN stored USING (station_id, hour_label)
