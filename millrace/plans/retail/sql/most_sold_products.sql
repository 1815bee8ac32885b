-- The 100 products that appear in the most sales.
SELECT
    product_id,
    count(*) AS sale_rows,
    row_number() OVER (ORDER BY count(*) DESC, product_id NULLS LAST)::INTEGER AS value_rank
FROM retail_transactions
WHERE quantity > 0
GROUP BY product_id
QUALIFY value_rank <= 100
