-- Mean revenue per sale for each month and location of 2024.
SELECT
    month(event_time)::INTEGER AS month,
    monthname(event_time) AS month_name,
    location,
    avg(quantity::BIGINT * unit_price) AS mean_revenue
FROM retail_transactions
JOIN retail_products USING (product_id)
JOIN retail_stores USING (store_id)
WHERE year(event_time) = 2024
GROUP BY ALL
ORDER BY month
