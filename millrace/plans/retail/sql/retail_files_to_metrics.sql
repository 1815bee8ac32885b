-- Sales and mean revenue per month, location and category, from the first line of each sale.
WITH lines AS (
    SELECT line_id, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder = 'sales' AND regexp_matches(line_text, '\S')
),
sales AS (
    SELECT
        doc ->> 'transaction_id' AS transaction_id,
        doc ->> 'product_id' AS product_id,
        doc ->> 'store_id' AS store_id,
        CASE WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(doc ->> 'timestamp', '%Y-%m-%d %H:%M:%S') END AS event_time,
        CASE WHEN json_type(doc, 'quantity') LIKE '%INT' THEN try_cast(doc ->> 'quantity' AS INTEGER) END AS quantity,
        CASE WHEN json_type(doc, 'unit_price') LIKE '%INT' THEN try_cast(doc ->> 'unit_price' AS INTEGER) END
            AS unit_price
    FROM lines
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, event_time ORDER BY line_id) = 1
)
SELECT
    year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month, location, category,
    count(*) AS sale_rows,
    round_even(avg(quantity::BIGINT * unit_price), 0)::BIGINT AS revenue
FROM sales
JOIN retail_products USING (product_id)
JOIN retail_stores USING (store_id)
WHERE event_time IS NOT NULL AND location IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
