-- The categories of March 2024, ranked by mean revenue within each location.
WITH cells AS (
    SELECT location, category, round_even(avg(quantity::BIGINT * unit_price), 0)::BIGINT AS revenue
    FROM retail_transactions
    JOIN retail_products USING (product_id)
    JOIN retail_stores USING (store_id)
    WHERE year(event_time) = 2024 AND month(event_time) = 3 AND location IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY location ORDER BY revenue DESC NULLS LAST, category)::INTEGER AS category_rank,
    max(revenue) OVER () AS period_peak
FROM cells
ORDER BY location, category_rank
