-- Each location's units in March 2024, with the label and colour of their trend.
WITH months AS (
    SELECT
        year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month, location,
        coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM retail_transactions
    JOIN retail_products USING (product_id)
    JOIN retail_stores USING (store_id)
    WHERE event_time IS NOT NULL AND location IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT
        *,
        lag(quantity) OVER (PARTITION BY location ORDER BY year, month) AS previous,
        (quantity - previous) / nullif(previous, 0) AS change
    FROM months
)
SELECT
    location,
    quantity,
    CASE WHEN change > 0 THEN printf('↑ %.2f%%', change) WHEN change < 0 THEN printf('↓ %.2f%%', -change) ELSE '-' END
        AS trend_label,
    CASE WHEN change > 0 THEN 'green' WHEN change < 0 THEN 'red' ELSE 'white' END AS trend_color
FROM changes
WHERE year = 2024 AND month = 3
