-- Settled payments that have no priced booking.
SELECT *
FROM payments
WHERE payment_status = 'Settled' AND booking_id IS NOT NULL
    AND NOT EXISTS (FROM bookings WHERE bookings.booking_id = payments.booking_id AND price IS NOT NULL)
