-- Every sale with each listing of its product and of its store.
SELECT transaction_id, quantity, unit_price, event_time, name, category, location, size, manager
FROM retail_transactions
JOIN retail_products USING (product_id)
JOIN retail_stores USING (store_id)
