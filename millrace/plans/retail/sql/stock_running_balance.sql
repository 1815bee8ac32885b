-- Each product's balance after every moment at which it moved.
SELECT
    product_id,
    event_time,
    sum(quantity_change)::BIGINT AS net_change,
    sum(net_change) OVER (PARTITION BY product_id ORDER BY event_time)::BIGINT AS balance
FROM (SELECT DISTINCT * FROM retail_inventory)
WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND quantity_change IS NOT NULL
GROUP BY product_id, event_time
