-- Every booking message with each payment message of the following hour.
WITH messages AS (
    SELECT topic, try(decode(payload)::JSON) AS doc
    FROM topic_messages
),
booked AS (
    SELECT
        doc ->> 'booking_id' AS booking_id,
        doc ->> 'customer_id' AS customer_id,
        doc ->> 'flight_id' AS flight_id,
        CASE WHEN regexp_full_match(doc ->> 'booking_time', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(doc ->> 'booking_time', '%Y-%m-%d %H:%M:%S') END AS booking_time,
        doc ->> 'origin' AS origin,
        doc ->> 'destination' AS destination,
        CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'price')::FLOAT END AS price
    FROM messages
    WHERE topic = 'bookings'
),
paid AS (
    SELECT
        doc ->> 'payment_id' AS payment_id,
        doc ->> 'booking_id' AS booking_id,
        CASE WHEN regexp_full_match(doc ->> 'payment_time', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(doc ->> 'payment_time', '%Y-%m-%d %H:%M:%S') END AS payment_time,
        doc ->> 'payment_method' AS payment_method,
        doc ->> 'payment_status' AS payment_status
    FROM messages
    WHERE topic = 'payments'
)
SELECT *
FROM booked
JOIN paid USING (booking_id)
WHERE payment_time BETWEEN booking_time AND booking_time + INTERVAL 1 HOUR
