-- The movements that complete sales imply and the inventory lacks.
WITH implied AS (
    SELECT DISTINCT transaction_id, product_id, store_id, event_time, -quantity::BIGINT AS quantity_change
    FROM retail_transactions
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND event_time IS NOT NULL AND quantity IS NOT NULL
)
SELECT *
FROM implied
ANTI JOIN retail_inventory USING (product_id, store_id, event_time, quantity_change)
