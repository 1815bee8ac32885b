-- Three rows for each product listing.
SELECT product_id, 'name' AS field_name, name AS field_value FROM retail_products
UNION ALL
SELECT product_id, 'category', category FROM retail_products
UNION ALL
SELECT product_id, 'base_price', base_price::TEXT FROM retail_products
