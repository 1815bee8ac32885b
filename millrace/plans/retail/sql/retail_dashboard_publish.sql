-- The cells of all five panels for March 2024.
WITH mart AS (
    SELECT
        year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month, location, category, quantity,
        quantity::BIGINT * unit_price AS revenue,
        trim(string_split(location, ',')[2], ' ') AS state
    FROM retail_transactions
    JOIN retail_products USING (product_id)
    JOIN retail_stores USING (store_id)
    WHERE event_time IS NOT NULL
),
units AS (
    SELECT
        year, month, location,
        coalesce(sum(quantity), 0) AS total,
        lag(total) OVER (PARTITION BY location ORDER BY year, month) AS previous
    FROM mart
    WHERE location IS NOT NULL
    GROUP BY year, month, location
    QUALIFY year = 2024 AND month = 3
)
SELECT 'quantity' AS panel, year, month, location AS place, NULL::TEXT AS category, total::DOUBLE AS figure FROM units
UNION ALL
SELECT 'change', year, month, location, NULL, (total - previous) / nullif(previous, 0) FROM units
UNION ALL
SELECT 'categories', year, month, location, category, round_even(avg(revenue), 0)
FROM mart
WHERE year = 2024 AND month = 3 AND location IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'heatmap', year, month, location, NULL, avg(revenue) FROM mart WHERE year = 2024 GROUP BY ALL
UNION ALL
SELECT 'states', year, month, state, NULL, avg(revenue) FROM mart WHERE state IS NOT NULL GROUP BY ALL
