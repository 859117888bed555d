-- uses: clock_hours
WITH kinds AS (
    SELECT *, coalesce(upper(trim(bulletin_type, ' ')) IN ('TEMPO', 'PROB30'), false) AS passing
    FROM clock_hours
), prevailing AS (
    SELECT * FROM kinds
    WHERE NOT passing
    QUALIFY row_number() OVER (
        PARTITION BY station_id, hour ORDER BY issue_time DESC NULLS LAST, seq DESC) = 1
)
SELECT station_id, hour_label, p.seq, p.wind_speed, p.ceiling_ft, count(t.seq) AS tempo_count,
    max(greatest(p.wind_speed, t.wind_speed)) AS worst_wind_speed,
    min(least(p.ceiling_ft, t.ceiling_ft)) AS worst_ceiling_ft
FROM prevailing p
LEFT JOIN (SELECT * FROM kinds WHERE passing) t USING (station_id, hour_label, issue_time)
GROUP BY ALL
