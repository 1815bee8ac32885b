-- Every booking with each payment made at or after it.
SELECT bookings.*, payment_id, payments.booking_id AS payment_booking_id, payment_time, payment_method, payment_status
FROM bookings
JOIN payments USING (booking_id)
WHERE payment_time >= booking_time
