-- The measures of every readable cloud text.
-- uses: cloud_lists, layer_values
SELECT text, count(layer_no)::INT AS layer_count, max(cover) AS max_cover,
    min(base_height) FILTER (cover > 50 AND base_height >= 0) AS ceiling_ft,
    sum(base_height) AS base_sum, count(base_height) AS base_count
FROM cloud_lists LEFT JOIN layer_values USING (text)
GROUP BY text
