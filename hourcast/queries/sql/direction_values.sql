-- Every readable direction text with its degrees.
-- uses: all_texts
SELECT DISTINCT wind_direction AS text, TRY_CAST(wind_direction AS INT) AS degrees
FROM all_texts
WHERE regexp_full_match(wind_direction, ' *[+-]?\d+ *')
