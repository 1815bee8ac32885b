-- Stores in which fewer than 19 of 20 sales name their product.
SELECT store_id, count(*) AS group_rows, count(product_id) AS filled_rows, filled_rows / group_rows AS filled_share
FROM retail_transactions
GROUP BY store_id
HAVING 20 * filled_rows < 19 * group_rows
