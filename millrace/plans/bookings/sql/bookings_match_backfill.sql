-- Every booking with each of its payments of the following hour.
SELECT *
FROM bookings
JOIN payments USING (booking_id)
WHERE payment_time BETWEEN booking_time AND booking_time + INTERVAL 1 HOUR
