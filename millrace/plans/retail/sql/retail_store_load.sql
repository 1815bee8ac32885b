-- The lines of the stores export that are objects and whose size, if any, is an integer.
WITH lines AS (
    SELECT CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder = 'stores' AND regexp_matches(line_text, '\S')
)
SELECT
    doc ->> 'store_id' AS store_id,
    doc ->> 'location' AS location,
    CASE WHEN json_type(doc, 'size') LIKE '%INT' THEN try_cast(doc ->> 'size' AS BIGINT) END AS size,
    doc ->> 'manager' AS manager
FROM lines
WHERE doc IS NOT NULL AND (size IS NOT NULL OR (doc ->> 'size') IS NULL)
