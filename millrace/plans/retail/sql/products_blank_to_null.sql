-- The products without their supplier, and with null for empty text.
SELECT
    nullif(product_id, '') AS stg_product_id,
    nullif(name, '') AS stg_name,
    nullif(category, '') AS stg_category,
    base_price AS stg_base_price
FROM retail_products
