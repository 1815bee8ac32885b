-- The bookings that came as a JSON body without attributes.
WITH bodies AS (
    SELECT message_id, try(decode(payload)::JSON) AS doc
    FROM topic_envelopes
    WHERE topic = 'bookings' AND coalesce(cardinality(attributes), 0) = 0
)
SELECT
    message_id,
    doc ->> 'booking_id' AS booking_id,
    doc ->> 'customer_id' AS customer_id,
    doc ->> 'flight_id' AS flight_id,
    CASE WHEN regexp_full_match(doc ->> 'booking_time', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(doc ->> 'booking_time', '%Y-%m-%d %H:%M:%S') END AS booking_time,
    doc ->> 'origin' AS origin,
    doc ->> 'destination' AS destination,
    CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'price')::FLOAT END AS price
FROM bodies
WHERE booking_id IS NOT NULL
