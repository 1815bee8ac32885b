-- The rows per day of the two cleaned streams and of both copies of their matches.
WITH booked AS (SELECT DISTINCT booking_id, booking_time FROM bookings WHERE booking_id IS NOT NULL),
paid AS (SELECT DISTINCT booking_id, payment_time FROM payments WHERE payment_id IS NOT NULL),
sunk AS (
    SELECT 'bookings' AS sink, booking_time AS event_time FROM booked
    UNION ALL
    SELECT 'payments', payment_time FROM paid
    UNION ALL
    SELECT unnest(['warehouse', 'preview']), booking_time
    FROM booked
    JOIN paid USING (booking_id)
    WHERE payment_time BETWEEN booking_time AND booking_time + INTERVAL 1 HOUR
)
SELECT sink, event_time::DATE AS event_date, count(*) AS row_count
FROM sunk
GROUP BY ALL
