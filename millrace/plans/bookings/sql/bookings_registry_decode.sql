-- Each message's schema id and booking, read from behind its five-byte header.
WITH frames AS (
    SELECT message_id, CASE WHEN regexp_matches(hex(payload), '^00.{8}') THEN hex(payload) END AS digits
    FROM topic_messages
    WHERE topic = 'bookings_registry'
),
bodies AS (
    SELECT
        *,
        try(decode(unhex(digits[11:]))) AS body,
        CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS doc
    FROM frames
)
SELECT
    message_id,
    ('0x' || digits[3:10])::BIGINT AS schema_id,
    doc ->> 'booking_id' AS booking_id,
    doc ->> 'customer_id' AS customer_id,
    doc ->> 'flight_id' AS flight_id,
    doc ->> 'booking_time' AS booking_time,
    doc ->> 'origin' AS origin,
    doc ->> 'destination' AS destination,
    CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> 'price')::FLOAT END AS price
FROM bodies
