-- The number of failures of each check on the mart's inputs.
WITH report (test_name, failures) AS (
    SELECT 'sale_unique', count(*)
    FROM (SELECT 1 FROM retail_transactions GROUP BY transaction_id, event_time HAVING count(*) > 1)
    UNION ALL
    SELECT 'sale_time_filled', count(*) FROM retail_transactions WHERE event_time IS NULL
    UNION ALL
    SELECT 'sale_quantity_range', count(*) FROM retail_transactions WHERE quantity NOT BETWEEN 1 AND 99
    UNION ALL
    SELECT 'sale_product_known', count(product_id) FROM retail_transactions ANTI JOIN retail_products USING (product_id)
    UNION ALL
    SELECT 'sale_store_known', count(store_id) FROM retail_transactions ANTI JOIN retail_stores USING (store_id)
    UNION ALL
    SELECT 'product_unique', count(*)
    FROM (SELECT 1 FROM retail_products GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL
    SELECT 'store_unique', count(*) FROM (SELECT 1 FROM retail_stores GROUP BY store_id HAVING count(store_id) > 1)
    UNION ALL
    SELECT 'store_location_not_empty', count(*) FROM retail_stores WHERE trim(location, ' ') = ''
)
SELECT *, failures = 0 AS passed FROM report
