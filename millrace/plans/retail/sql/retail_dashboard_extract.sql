-- The mart in time order, with calendar fields, revenue and state.
SELECT
    transaction_id, quantity, unit_price, event_time, name, category, location, size, manager,
    event_time::DATE AS txn_date,
    year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month,
    monthname(event_time) AS month_name,
    dayname(event_time) AS dow,
    quantity::BIGINT * unit_price AS revenue,
    trim(string_split(location, ',')[2], ' ') AS state_code
FROM retail_transactions
JOIN retail_products USING (product_id)
JOIN retail_stores USING (store_id)
ORDER BY event_time NULLS FIRST, transaction_id
