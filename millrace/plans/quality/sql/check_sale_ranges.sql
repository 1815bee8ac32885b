-- Quantities outside 1 to 99, and prices outside 0 to the product's base price.
SELECT
    transaction_id,
    'quantity' AS column_name,
    quantity::BIGINT AS found_value,
    1::BIGINT AS min_value,
    99::BIGINT AS max_value
FROM retail_transactions
WHERE quantity NOT BETWEEN 1 AND 99
UNION ALL
SELECT transaction_id, 'unit_price', unit_price, 0, top_price
FROM retail_transactions
LEFT JOIN (SELECT product_id, max(base_price) AS top_price FROM retail_products GROUP BY product_id) USING (product_id)
WHERE unit_price < 0 OR unit_price > top_price
