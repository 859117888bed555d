SELECT * EXCLUDE (received_at) FROM bulletins ORDER BY seq LIMIT 5
