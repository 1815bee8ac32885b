-- Mean revenue per sale by month and state.
SELECT
    year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month,
    trim(string_split(location, ',')[2], ' ') AS state_code,
    avg(quantity::BIGINT * unit_price) AS mean_revenue
FROM retail_transactions
JOIN retail_products USING (product_id)
JOIN retail_stores USING (store_id)
WHERE event_time IS NOT NULL AND state_code IS NOT NULL
GROUP BY ALL
