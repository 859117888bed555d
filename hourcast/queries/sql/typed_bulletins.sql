-- uses: facts
SELECT seq, station_id, issue_time, valid_from, valid_to, wind_direction, wind_speed,
    cloud_coverage, bulletin_type
FROM facts
