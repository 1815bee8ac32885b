-- The first copy of each booking with the first copy of each payment of the following hour.
WITH envelopes AS (
    SELECT
        *,
        decode(attributes['booking_id'][1]) AS booking_id,
        CASE WHEN regexp_full_match(decode(attributes['event_timestamp'][1]), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(decode(attributes['event_timestamp'][1]), '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM topic_envelopes
),
booked AS (
    SELECT
        booking_id,
        decode(attributes['customer_id'][1]) AS customer_id,
        decode(attributes['flight_id'][1]) AS flight_id,
        event_time AS booking_time,
        decode(attributes['origin'][1]) AS origin,
        decode(attributes['destination'][1]) AS destination,
        CASE WHEN regexp_full_match(decode(attributes['price'][1]), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN decode(attributes['price'][1])::FLOAT END AS price
    FROM envelopes
    WHERE topic = 'bookings'
    QUALIFY row_number() OVER (PARTITION BY booking_id, event_time ORDER BY message_id) = 1
),
paid AS (
    SELECT
        decode(attributes['payment_id'][1]) AS payment_id,
        booking_id,
        event_time AS payment_time,
        decode(attributes['payment_method'][1]) AS payment_method,
        decode(attributes['payment_status'][1]) AS payment_status
    FROM envelopes
    WHERE topic = 'payments' AND payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id, event_time ORDER BY message_id) = 1
)
SELECT *
FROM booked
JOIN paid USING (booking_id)
WHERE payment_time BETWEEN booking_time AND booking_time + INTERVAL 1 HOUR
