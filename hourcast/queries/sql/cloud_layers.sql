-- uses: layer_values
SELECT seq, layer_no, cover, base_height, cloud_type
FROM bulletins JOIN layer_values ON text = cloud_coverage
