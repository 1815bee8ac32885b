-- Sales and units of every store in every week, with 0 where nothing was sold.
WITH calendar AS (
    SELECT store_id, unnest(range(DATE '2022-12-26', DATE '2024-07-01', INTERVAL 7 DAY))::DATE AS date_week
    FROM (SELECT DISTINCT store_id FROM retail_stores WHERE store_id IS NOT NULL)
),
sold AS (
    SELECT store_id, date_trunc('week', event_time)::DATE AS date_week, transaction_id, quantity
    FROM retail_transactions
)
SELECT store_id, date_week, count(transaction_id) AS sale_rows, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM calendar
LEFT JOIN sold USING (store_id, date_week)
GROUP BY ALL
