-- uses: hour_winners
SELECT hour_label, seq, station_id, issue_time, wind_direction, wind_speed, bulletin_type,
    candidates
FROM hour_winners
