WITH marked AS (
    SELECT station_id, received_at, received_at - INTERVAL 30 HOUR
        > lag(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS after_silence
    FROM bulletins
    WHERE station_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (after_silence) OVER (PARTITION BY station_id ORDER BY received_at) AS n
    FROM marked
)
SELECT station_id, min(received_at) AS first_received, max(received_at) AS last_received,
    count(*) AS bulletin_count
FROM numbered
GROUP BY station_id, n
