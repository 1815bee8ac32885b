-- Per route, the bookings that got an attempt and a settlement within the hour.
WITH outcomes AS (
    SELECT
        origin,
        destination,
        min(payment_time) AS first_attempt,
        min(epoch_us(payment_time) - epoch_us(booking_time)) FILTER (payment_status = 'Settled') AS micros_to_settle
    FROM bookings
    LEFT JOIN payments ON payments.booking_id = bookings.booking_id
        AND payment_time BETWEEN booking_time AND booking_time + INTERVAL 1 HOUR
    WHERE bookings.booking_id IS NOT NULL AND booking_time IS NOT NULL
        AND origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY bookings.booking_id, booking_time, origin, destination
)
SELECT
    origin,
    destination,
    count(*) AS booked,
    count(first_attempt) AS attempted,
    count(micros_to_settle) AS settled,
    avg(micros_to_settle) / 1e6 AS mean_seconds_to_settle
FROM outcomes
GROUP BY ALL
