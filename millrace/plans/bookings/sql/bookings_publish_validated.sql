-- The verdict on every booking and payment line that isn't blank.
WITH lines AS (
    SELECT line_id, folder, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder IN ('bookings', 'payments') AND regexp_matches(line_text, '\S')
),
faults AS (
    SELECT
        *,
        CASE folder
            WHEN 'bookings'
                THEN ['booking_id', 'customer_id', 'flight_id', 'booking_time', 'origin', 'destination', 'price']
            ELSE ['payment_id', 'booking_id', 'payment_time', 'payment_method', 'payment_status']
        END AS allowed,
        list_min([name FOR name IN json_keys(doc) IF NOT list_contains(allowed, name)]) AS extra,
        list_min([
            name FOR name IN json_keys(doc)
            IF NOT list_contains(if(name = 'price', ['BIGINT', 'UBIGINT', 'DOUBLE'], ['VARCHAR']), json_type(doc, name))
        ]) AS mistyped
    FROM lines
)
SELECT
    line_id,
    folder AS topic,
    CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN extra IS NOT NULL THEN 'extra_field'
        WHEN mistyped IS NOT NULL THEN 'wrong_type'
        ELSE 'valid'
    END AS verdict,
    coalesce(extra, mistyped) AS bad_field,
    CASE WHEN verdict = 'valid' THEN doc ->> if(folder = 'bookings', 'booking_id', 'payment_id') END AS message_key
FROM faults
