-- Stores whose latest sale was over a day old on 1 July 2024.
SELECT store_id, max(event_time) AS most_recent, TIMESTAMP '2024-06-30' AS threshold
FROM retail_transactions
GROUP BY store_id
HAVING most_recent < threshold
