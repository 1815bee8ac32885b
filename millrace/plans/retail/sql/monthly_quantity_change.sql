-- Units per month and location, against the location's last earlier month with sales.
WITH months AS (
    SELECT
        year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month, location,
        coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM retail_transactions
    JOIN retail_products USING (product_id)
    JOIN retail_stores USING (store_id)
    WHERE event_time IS NOT NULL AND location IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    lag(quantity) OVER (PARTITION BY location ORDER BY year, month) AS prev_quantity,
    (quantity - prev_quantity) / nullif(prev_quantity, 0) AS pct_change
FROM months
