-- Every booking with each of its payments.
SELECT *
FROM bookings
JOIN payments USING (booking_id)
