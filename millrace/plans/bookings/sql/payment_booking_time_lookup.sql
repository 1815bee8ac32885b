-- Each payment with the latest time of its booking, or a default, and its deadline.
WITH found AS (
    SELECT *, (SELECT max(booking_time) FROM bookings WHERE booking_id = payments.booking_id) AS latest
    FROM payments
)
SELECT
    payment_id, booking_id, payment_time,
    coalesce(latest, TIMESTAMP '1970-01-01 23:59:59') AS booking_time,
    latest IS NOT NULL AS booking_found,
    booking_time + INTERVAL 60 MINUTE AS pay_by
FROM found
