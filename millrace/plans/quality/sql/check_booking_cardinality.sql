-- Booking ids that aren't equally frequent in bookings and payments.
WITH booked AS (SELECT booking_id, count(*) AS n FROM bookings GROUP BY booking_id),
paid AS (SELECT booking_id, count(*) AS n FROM payments GROUP BY booking_id)
SELECT
    coalesce(booked.booking_id, paid.booking_id) AS booking_id,
    coalesce(booked.n, 0) AS booking_rows,
    coalesce(paid.n, 0) AS payment_rows
FROM booked
FULL JOIN paid ON booked.booking_id IS NOT DISTINCT FROM paid.booking_id
WHERE booked.n IS DISTINCT FROM paid.n
