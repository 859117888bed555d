-- The typed layers of every readable cloud text.
-- uses: cloud_lists
SELECT text, layer_no::INT AS layer_no,
    CASE WHEN json_type(layer, 'cover') LIKE '%BIGINT'
        THEN TRY_CAST(layer ->> 'cover' AS BIGINT) END AS cover,
    CASE WHEN json_type(layer, 'baseHeight') LIKE '%BIGINT'
        THEN TRY_CAST(layer ->> 'baseHeight' AS BIGINT) END AS base_height,
    layer ->> 'type' AS cloud_type
FROM (
    SELECT text, unnest(layers) AS layer, generate_subscripts(layers, 1) AS layer_no
    FROM cloud_lists
)
