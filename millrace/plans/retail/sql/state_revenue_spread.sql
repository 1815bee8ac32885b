-- The lowest, median and highest of the monthly state means.
WITH means AS (
    SELECT avg(quantity::BIGINT * unit_price) AS mean
    FROM retail_transactions
    JOIN retail_products USING (product_id)
    JOIN retail_stores USING (store_id)
    WHERE event_time IS NOT NULL AND location LIKE '%,%'
    GROUP BY date_trunc('month', event_time), trim(string_split(location, ',')[2], ' ')
)
SELECT count(mean) AS group_count, min(mean) AS min_revenue, median(mean) AS median_revenue, max(mean) AS max_revenue
FROM means
