-- The dated sales and stock movements in one table.
SELECT 'retail_transactions' AS source_relation, * REPLACE (quantity::BIGINT AS quantity)
FROM retail_transactions
WHERE event_time IS NOT NULL
UNION ALL BY NAME
SELECT 'retail_inventory' AS source_relation, * REPLACE (quantity_change::BIGINT AS quantity_change)
FROM retail_inventory
WHERE event_time IS NOT NULL
