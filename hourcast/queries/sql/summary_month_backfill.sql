-- uses: legacy_table_migration, station_hourly_summary
SELECT * EXCLUDE (run_id, rows_dropped), 'legacy' AS origin
FROM legacy_table_migration
WHERE hour_label NOT LIKE '2024-10%'
UNION ALL
SELECT *, 'rebuilt' FROM station_hourly_summary WHERE hour_label LIKE '2024-10%'
