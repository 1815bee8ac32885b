-- Each booking with its predecessor, the first booking of its trip, and its leg number.
WITH RECURSIVE kept AS (
    SELECT booking_id, customer_id, booking_time, origin, destination
    FROM bookings
    WHERE booking_id IS NOT NULL AND customer_id IS NOT NULL AND booking_time IS NOT NULL
        AND origin IS NOT NULL AND destination IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY booking_time, customer_id, origin, destination) = 1
),
linked AS MATERIALIZED (
    SELECT kept.booking_id, kept.customer_id, earlier.booking_id AS previous_booking_id
    FROM kept
    LEFT JOIN kept AS earlier ON earlier.customer_id = kept.customer_id
        AND earlier.destination = kept.origin
        AND earlier.booking_time < kept.booking_time
        AND earlier.booking_time >= kept.booking_time - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY kept.booking_id ORDER BY earlier.booking_time DESC, earlier.booking_id) = 1
),
trips AS (
    SELECT *, booking_id AS trip_id, 1::BIGINT AS leg_no FROM linked WHERE previous_booking_id IS NULL
    UNION ALL
    SELECT linked.*, trip_id, leg_no + 1 FROM trips JOIN linked ON linked.previous_booking_id = trips.booking_id
)
SELECT * FROM trips
