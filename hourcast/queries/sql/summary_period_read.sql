-- uses: station_hourly_summary
SELECT row_number() OVER (ORDER BY hour_label, station_id) AS row_no, *
FROM station_hourly_summary
WHERE hour_label >= '2024-10-25 00:00:00' AND hour_label < '2024-11-05 00:00:00'
ORDER BY row_no
