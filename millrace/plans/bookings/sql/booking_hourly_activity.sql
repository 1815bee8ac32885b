-- Bookings and payment attempts for every hour of the first half of 2024.
SELECT
    date_hour,
    (SELECT count(*) FROM bookings WHERE date_trunc('hour', booking_time) = date_hour) AS booking_rows,
    (SELECT count(*) FROM payments WHERE date_trunc('hour', payment_time) = date_hour) AS payment_rows
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) AS calendar (date_hour)
