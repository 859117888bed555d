-- Every readable time text with its UTC instant.
-- uses: all_texts
WITH split AS (
    SELECT text, regexp_extract(
        trim(text, ' '),
        '^(\d{4}-\d\d-\d\d)[T ]([01]\d|2[0-3])((?::[0-5]\d){2})(?:\.\d+)?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['ymd', 'hh', 'rest', 'sign', 'zone_hh', 'zone_mm']) AS part
    FROM (SELECT DISTINCT unnest(times) AS text FROM all_texts)
), local_times AS (
    SELECT text, TRY_CAST(part.ymd || ' ' || part.hh || part.rest AS TIMESTAMP) AS wall,
        coalesce(TRY_CAST(part.zone_hh AS INT) * 60 + TRY_CAST(part.zone_mm AS INT), 0)
            * if(part.sign = '-', -1, 1) AS ahead
    FROM split
)
SELECT text, wall - to_minutes(ahead) AS instant
FROM local_times
WHERE wall IS NOT NULL AND abs(ahead) <= 18 * 60
