-- Units sold against units delivered, per store and month.
WITH sales AS (
    SELECT store_id, date_trunc('month', event_time)::DATE AS month_start, sum(quantity)::BIGINT AS sold
    FROM retail_transactions
    GROUP BY ALL
),
deliveries AS (
    SELECT
        store_id,
        date_trunc('month', event_time)::DATE AS month_start,
        sum(quantity_change) FILTER (quantity_change > 0)::BIGINT AS delivered
    FROM retail_inventory
    GROUP BY ALL
)
SELECT
    store_id, month_start, sold, delivered,
    coalesce(delivered, 0) + coalesce(sold, 0) AS units_handled,
    coalesce(delivered, 0) - coalesce(sold, 0) AS net_units,
    sold / nullif(delivered, 0) AS sell_through,
    delivered / nullif(sold, 0) AS cover_ratio
FROM sales
FULL JOIN deliveries USING (store_id, month_start)
WHERE store_id IS NOT NULL AND month_start IS NOT NULL
