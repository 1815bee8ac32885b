-- Sales that were landed more than once.
SELECT
    transaction_id,
    event_time,
    count(*) AS row_count,
    count(DISTINCT (product_id, quantity, unit_price, store_id)) AS version_count
FROM retail_transactions
GROUP BY ALL
HAVING row_count > 1
