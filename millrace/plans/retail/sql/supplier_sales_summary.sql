-- Sales with their products, per supplier, per supplier and category, and per supplier, category and month.
SELECT
    (3 - grouping(category) - grouping(month_start))::INTEGER AS group_level,
    supplier_id,
    category,
    month_start,
    count(*) AS sale_rows,
    count(DISTINCT product_id) AS product_count,
    sum(quantity)::BIGINT AS quantity,
    sum(quantity::BIGINT * unit_price)::BIGINT AS revenue
FROM (SELECT *, date_trunc('month', event_time)::DATE AS month_start FROM retail_transactions)
JOIN retail_products USING (product_id)
GROUP BY supplier_id, ROLLUP (category, month_start)
