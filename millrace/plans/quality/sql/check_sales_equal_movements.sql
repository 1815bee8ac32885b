-- Sales and outgoing movements that don't pair up one to one.
WITH both_sides AS (
    SELECT product_id, store_id, event_time, quantity::BIGINT AS units, true AS is_sale FROM retail_transactions
    UNION ALL
    SELECT product_id, store_id, event_time, -quantity_change::BIGINT, false
    FROM retail_inventory
    WHERE quantity_change < 0
)
SELECT
    product_id, store_id, event_time, units,
    count(*) FILTER (is_sale) AS sale_rows,
    count(*) FILTER (NOT is_sale) AS movement_rows
FROM both_sides
GROUP BY ALL
HAVING sale_rows <> movement_rows
