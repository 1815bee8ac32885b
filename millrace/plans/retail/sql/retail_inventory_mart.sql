-- Opening and closing stock of every store and category in every month, and its value at base price.
WITH listings AS (
    SELECT product_id, category, base_price
    FROM retail_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY base_price DESC, category DESC) = 1
),
movements AS (
    SELECT
        store_id,
        category,
        base_price,
        quantity_change::HUGEINT AS change,
        date_trunc('month', event_time)::DATE AS moved_in,
        unnest(generate_series(DATE '2023-01-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT * FROM retail_inventory WHERE event_time IS NOT NULL AND quantity_change IS NOT NULL)
    LEFT JOIN listings USING (product_id)
)
SELECT
    store_id,
    category,
    month_start,
    sum(if(moved_in < month_start, change, 0))::BIGINT AS opening_units,
    sum(if(moved_in = month_start AND change > 0, change, 0))::BIGINT AS units_in,
    sum(if(moved_in = month_start AND change < 0, -change, 0))::BIGINT AS units_out,
    sum(if(moved_in <= month_start, change, 0))::BIGINT AS closing_units,
    try_cast(sum(if(moved_in <= month_start, change * coalesce(base_price, 0), 0)) AS BIGINT) AS closing_value
FROM movements
GROUP BY store_id, category, month_start
