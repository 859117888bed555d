-- The combinations of texts that are passed on once resends are removed.
SELECT DISTINCT * EXCLUDE (seq, received_at) FROM bulletins
