-- The sessions of three or more distinct attempts on one booking, with at most 30 minutes between neighbours.
WITH attempts AS (
    SELECT
        *,
        payment_time > lag(payment_time) OVER (PARTITION BY booking_id ORDER BY payment_time) + INTERVAL 30 MINUTE
            AS opens
    FROM (SELECT DISTINCT * FROM payments WHERE booking_id IS NOT NULL AND payment_time IS NOT NULL)
)
SELECT
    booking_id,
    min(payment_time) AS first_attempt,
    max(payment_time) AS last_attempt,
    count(*) AS attempts,
    count(*) FILTER (payment_status = 'Declined') AS declined,
    count(*) FILTER (payment_status = 'Settled') AS settled
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY booking_id ORDER BY payment_time) AS number FROM attempts)
GROUP BY booking_id, number
HAVING count(*) >= 3
