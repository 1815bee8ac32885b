-- Mean revenue per sale by month, location and category, rounded half to even.
SELECT
    year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month, location, category,
    round_even(avg(quantity::BIGINT * unit_price), 0)::BIGINT AS revenue
FROM retail_transactions
JOIN retail_products USING (product_id)
JOIN retail_stores USING (store_id)
WHERE event_time IS NOT NULL AND location IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
