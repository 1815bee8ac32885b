-- Each mart row with the quantity of the row before it in one time order.
SELECT
    transaction_id,
    event_time,
    quantity,
    lag(quantity) OVER (ORDER BY event_time NULLS FIRST, transaction_id, quantity NULLS FIRST) AS prev_quantity
FROM retail_transactions
JOIN retail_products USING (product_id)
JOIN retail_stores USING (store_id)
