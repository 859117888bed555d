-- uses: clock_winners
SELECT station_id, hour_label, seq, issue_time, wind_direction, wind_speed, max_cover, ceiling_ft
FROM clock_winners
