-- The lines of the products export that are objects and whose base_price, if any, is an integer.
WITH lines AS (
    SELECT CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder = 'products' AND regexp_matches(line_text, '\S')
)
SELECT
    doc ->> 'product_id' AS product_id,
    doc ->> 'name' AS name,
    doc ->> 'category' AS category,
    CASE WHEN json_type(doc, 'base_price') LIKE '%INT' THEN try_cast(doc ->> 'base_price' AS BIGINT) END AS base_price,
    doc ->> 'supplier_id' AS supplier_id
FROM lines
WHERE doc IS NOT NULL AND (base_price IS NOT NULL OR (doc ->> 'base_price') IS NULL)
