-- Totals of the distinct sales per hour and location.
SELECT
    date_trunc('hour', event_time) AS hour_start,
    location,
    count(*) AS sale_rows,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(quantity::BIGINT * unit_price), 0)::BIGINT AS revenue
FROM (SELECT DISTINCT * FROM retail_transactions)
JOIN retail_stores USING (store_id)
WHERE event_time IS NOT NULL AND location IS NOT NULL
GROUP BY ALL
