-- One envelope for each booking or payment line that isn't blank.
WITH lines AS (
    SELECT folder AS topic, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder IN ('bookings', 'payments') AND regexp_matches(line_text, '\S')
),
envelopes AS (
    SELECT
        topic,
        doc ->> if(topic = 'bookings', 'booking_time', 'payment_time') AS written_time,
        CASE WHEN regexp_full_match(written_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(written_time, '%Y-%m-%d %H:%M:%S') END AS event_timestamp,
        CASE topic
            WHEN 'bookings'
                THEN ['booking_id', 'customer_id', 'flight_id', 'booking_time', 'origin', 'destination', 'price']
            ELSE ['payment_id', 'booking_id', 'payment_time', 'payment_method', 'payment_status']
        END AS names,
        [if(name LIKE '%time', event_timestamp::TEXT, doc ->> name) FOR name IN names] AS texts
    FROM lines
)
SELECT
    topic,
    texts[1] AS message_key,
    event_timestamp,
    '{' || array_to_string([name || ' -> ' || coalesce(texts[place], 'null') FOR name, place IN names], ', ') || '}'
        AS payload,
    array_to_string(
        [
            if(name LIKE '%time', 'event_timestamp', name) || '=' || coalesce(texts[place], 'null')
            FOR name, place IN names
        ],
        ';'
    ) AS attribute_text
FROM envelopes
