-- Columns that have no value, or only one, in all of a store's sales.
WITH stores AS (
    SELECT
        store_id,
        unnest(['product_id', 'quantity', 'unit_price']) AS column_name,
        unnest([count(DISTINCT product_id), count(DISTINCT quantity), count(DISTINCT unit_price)]) AS distinct_values,
        count(*) AS group_rows
    FROM retail_transactions
    GROUP BY store_id
)
SELECT store_id, column_name, if(distinct_values = 0, 'at_least_one', 'not_constant') AS test_name, group_rows
FROM stores
WHERE distinct_values <= 1
