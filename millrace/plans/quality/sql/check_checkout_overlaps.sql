-- Checkouts that have no length or overlap the customer's next.
WITH checkouts AS (
    SELECT customer_id, booking_id, min(booking_time) AS range_start, max(payment_time) AS range_end
    FROM bookings
    JOIN payments USING (booking_id)
    WHERE customer_id IS NOT NULL AND booking_time IS NOT NULL AND payment_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    lead(range_start) OVER (PARTITION BY customer_id ORDER BY range_start, range_end, booking_id) AS next_start,
    CASE WHEN range_end <= range_start THEN 'not_positive' WHEN range_end > next_start THEN 'overlap' END AS problem
FROM checkouts
QUALIFY problem IS NOT NULL
