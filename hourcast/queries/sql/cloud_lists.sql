-- Every readable cloud text with its list of JSON objects.
-- uses: all_texts
WITH docs AS (
    SELECT text, TRY_CAST(text AS JSON) AS doc,
        CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN json_extract(doc, '$[*]') END
            AS layers
    FROM (SELECT DISTINCT cloud_coverage AS text FROM all_texts)
)
SELECT text, layers
FROM docs
WHERE len([layer FOR layer IN layers IF json_type(layer) IS DISTINCT FROM 'OBJECT']) = 0
