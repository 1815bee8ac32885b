-- Sales, units and mean revenue per location and weekday.
SELECT
    location,
    dayname(event_time) AS dow,
    isodow(event_time)::INTEGER AS dow_order,
    count(*) AS sale_rows,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    avg(quantity::BIGINT * unit_price) AS mean_revenue
FROM retail_transactions
JOIN retail_products USING (product_id)
JOIN retail_stores USING (store_id)
WHERE event_time IS NOT NULL AND location IS NOT NULL
GROUP BY ALL
ORDER BY location, dow_order
