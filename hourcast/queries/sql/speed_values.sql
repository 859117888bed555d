-- Every readable speed text with its knots.
-- uses: all_texts
SELECT DISTINCT wind_speed AS text,
    TRY_CAST(printf('%.1f', TRY_CAST(wind_speed AS FLOAT)::DOUBLE) AS DECIMAL(3, 1)) AS knots
FROM all_texts
WHERE regexp_full_match(wind_speed, ' *[+-]?\d+(\.\d+)? *')
