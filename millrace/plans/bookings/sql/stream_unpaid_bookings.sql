-- The bookings without a settled payment within their hour.
SELECT DISTINCT booking_id, booking_time, booking_time + INTERVAL 1 HOUR AS deadline
FROM bookings
WHERE booking_id IS NOT NULL AND booking_time IS NOT NULL AND NOT EXISTS (
    FROM payments
    WHERE payments.booking_id = bookings.booking_id
        AND payment_status = 'Settled'
        AND payment_time BETWEEN booking_time AND booking_time + INTERVAL 1 HOUR
)
