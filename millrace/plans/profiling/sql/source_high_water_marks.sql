-- The latest time of each source table.
WITH times (source_table, moment) AS (
    SELECT 'product_feed', last_update FROM product_feed
    UNION ALL
    SELECT 'retail_transactions', event_time FROM retail_transactions
    UNION ALL
    SELECT 'retail_inventory', event_time FROM retail_inventory
    UNION ALL
    SELECT 'bookings', booking_time FROM bookings
    UNION ALL
    SELECT 'payments', payment_time FROM payments
),
marked AS (SELECT *, max(moment) OVER (PARTITION BY source_table) AS mark FROM times)
SELECT
    source_table,
    max(moment) AS high_water_mark,
    coalesce(max(moment), TIMESTAMP '1900-01-01') AS next_cursor,
    count(*) FILTER (moment = mark) AS rows_at_mark,
    count(marked.source_table) - count(moment) AS undated_rows
FROM unnest(['product_feed', 'retail_transactions', 'retail_inventory', 'bookings', 'payments'])
    AS tables (source_table)
LEFT JOIN marked USING (source_table)
GROUP BY source_table
