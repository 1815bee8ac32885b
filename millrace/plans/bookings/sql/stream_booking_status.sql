-- Each booking's latest payment, the time of its first, and whether any was settled.
SELECT
    booking_id, payment_id, payment_time, payment_method, payment_status,
    min(payment_time) OVER (PARTITION BY booking_id) AS first_payment_time,
    bool_or(payment_status IS NOT DISTINCT FROM 'Settled') OVER (PARTITION BY booking_id) AS ever_settled
FROM payments
WHERE booking_id IS NOT NULL AND payment_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY payment_time DESC, payment_id DESC NULLS LAST, payment_status DESC NULLS LAST,
        payment_method DESC NULLS LAST
) = 1
