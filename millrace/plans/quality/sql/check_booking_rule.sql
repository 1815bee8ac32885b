-- Bookings without a positive price, or that end where they start.
SELECT * FROM bookings WHERE booking_id IS NOT NULL AND (price <= 0 OR origin = destination)
