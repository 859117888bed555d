-- uses: feed_grid_hours
SELECT if(landed_at < '2024-11-10', 1, 2) AS run_no,
    hour_label, average_wind_speed, most_common_wind_direction,
    maximum_cloud_coverage, average_cloud_base_height,
    if(run_no = 2, TRY_CAST(raw_line AS JSON) ->> 'visibility', NULL) AS visibility,
    if(run_no = 2, TRY_CAST(raw_line AS JSON) ->> 'windGust', NULL) AS wind_gust
FROM feed_grid_hours JOIN feed_lines ON line_id = seq
QUALIFY row_number() OVER (
    PARTITION BY run_no, hour ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
