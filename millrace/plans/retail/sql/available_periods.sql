-- The years and the month names that the mart has sales for.
WITH sold AS (
    SELECT event_time
    FROM retail_transactions
    WHERE event_time IS NOT NULL
        AND product_id IN (SELECT product_id FROM retail_products)
        AND store_id IN (SELECT store_id FROM retail_stores)
)
SELECT DISTINCT
    'year' AS period_kind,
    year(event_time)::TEXT AS period_label,
    dense_rank() OVER (ORDER BY year(event_time))::INTEGER AS sort_order
FROM sold
UNION ALL
SELECT DISTINCT 'month', monthname(event_time), dense_rank() OVER (ORDER BY month(event_time))::INTEGER FROM sold
