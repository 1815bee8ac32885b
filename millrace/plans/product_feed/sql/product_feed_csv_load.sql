-- The lines below the headers that have five well-quoted fields, each empty or fit for its column.
WITH split AS (
    SELECT [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM landing_lines
    WHERE folder = 'product_feed' AND line_no <> 1
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}')
),
typed AS (
    SELECT
        fields,
        CASE WHEN regexp_full_match(fields[1], '[+-]?\d+') THEN try_cast(fields[1] AS BIGINT) END AS id,
        CASE WHEN length(fields[3]) <= 50 THEN fields[3] END AS name,
        CASE WHEN length(fields[4]) <= 50 THEN fields[4] END AS category,
        CASE WHEN regexp_full_match(fields[5], '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(fields[5] AS DECIMAL(5, 2)) END AS price,
        CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\dZ?')
            THEN try_strptime(fields[2], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ']) END AS last_update
    FROM split
)
SELECT id, name, category, price, last_update
FROM typed
WHERE list_count(fields) = list_count([id::TEXT, name, category, price::TEXT, last_update::TEXT])
