-- The first line of each booking and of each payment, and their pairs within the hour.
WITH lines AS (
    SELECT line_id, folder, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder IN ('bookings', 'payments')
),
events AS (
    SELECT
        folder,
        doc,
        doc ->> 'booking_id' AS booking_id,
        doc ->> if(folder = 'bookings', 'booking_time', 'payment_time') AS written_time,
        CASE WHEN regexp_full_match(written_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(written_time, '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM lines
    WHERE (doc ->> if(folder = 'bookings', 'booking_id', 'payment_id')) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, booking_id, event_time ORDER BY line_id) = 1
),
booked AS (
    SELECT
        booking_id,
        doc ->> 'customer_id' AS customer_id,
        doc ->> 'flight_id' AS flight_id,
        event_time AS booking_time,
        doc ->> 'origin' AS origin,
        doc ->> 'destination' AS destination,
        CASE WHEN regexp_full_match(doc ->> 'price', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN (doc ->> 'price')::FLOAT END AS price
    FROM events
    WHERE folder = 'bookings'
),
paid AS (
    SELECT
        booking_id,
        doc ->> 'payment_id' AS payment_id,
        event_time AS payment_time,
        doc ->> 'payment_method' AS payment_method,
        doc ->> 'payment_status' AS payment_status
    FROM events
    WHERE folder = 'payments'
)
SELECT 'bookings' AS stream_name, * FROM booked
UNION ALL BY NAME
SELECT 'payments' AS stream_name, * FROM paid
UNION ALL BY NAME
SELECT 'matches' AS stream_name, *
FROM booked
JOIN paid USING (booking_id)
WHERE payment_time BETWEEN booking_time AND booking_time + INTERVAL 1 HOUR
