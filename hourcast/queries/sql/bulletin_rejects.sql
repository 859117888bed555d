-- uses: facts, cloud_layers
SELECT seq, reason, reason LIKE '%validity' AS dropped
FROM (
    SELECT seq, unnest([
        if(f.valid_from IS NULL OR f.valid_to IS NULL, 'bad_validity', NULL),
        if(f.valid_to < f.valid_from, 'reversed_validity', NULL),
        if(f.valid_to > f.valid_from + INTERVAL 384 HOUR, 'overlong_validity', NULL),
        if(f.station_id IS NULL, 'missing_station', NULL),
        if(f.issue_time IS NULL, 'bad_issue_time', NULL),
        if(b.wind_direction IS NOT NULL AND f.wind_direction IS NULL, 'bad_direction', NULL),
        if(b.wind_speed IS NOT NULL AND f.wind_speed IS NULL, 'bad_speed', NULL),
        if(b.cloud_coverage IS NOT NULL AND NOT f.clouds_readable, 'bad_clouds', NULL)
    ]) AS reason
    FROM bulletins b JOIN facts f USING (seq)
    UNION
    SELECT seq, 'bad_layer' FROM cloud_layers WHERE cover IS NULL OR base_height IS NULL
)
WHERE reason IS NOT NULL
