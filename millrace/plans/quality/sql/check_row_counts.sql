-- Products and months whose stock movements don't fit their sales.
WITH counts AS (
    SELECT
        product_id,
        date_trunc('month', event_time)::DATE AS month_start,
        count(transaction_id) AS sale_rows,
        count(*) FILTER (quantity_change < 0) AS outgoing,
        count(*) FILTER (quantity_change > 0) AS incoming
    FROM (FROM retail_transactions UNION ALL BY NAME FROM retail_inventory)
    GROUP BY ALL
)
SELECT 'equal_rowcount' AS test_name, product_id, month_start, sale_rows, outgoing AS movement_rows
FROM counts
WHERE outgoing <> sale_rows
UNION ALL
SELECT 'fewer_rows_than', product_id, month_start, sale_rows, incoming FROM counts WHERE incoming >= sale_rows
