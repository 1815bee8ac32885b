-- The fields and types that occur in each folder of JSON lines.
WITH lines AS (
    SELECT folder, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder <> 'product_feed'
),
fields AS (
    SELECT folder, field_name, nullif(json_type(doc, field_name), 'NULL') AS kind, doc ->> field_name AS written
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM lines)
)
SELECT
    folder,
    field_name,
    CASE
        WHEN bool_and(kind LIKE '%INT') AND count(try_cast(written AS BIGINT)) = count(kind) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'number'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'OBJECT') THEN 'object'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS present_lines,
    count(*) - count(kind) AS null_lines
FROM fields
GROUP BY folder, field_name
