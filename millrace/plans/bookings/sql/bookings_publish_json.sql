-- The lines that are objects with their own id as a string.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder IN ('bookings', 'payments') AND regexp_matches(line_text, '\S')
)
SELECT
    line_id,
    folder AS topic,
    doc ->> if(folder = 'bookings', 'booking_id', 'payment_id') AS message_key,
    line_text AS payload,
    len(list_distinct(json_keys(doc)))::INTEGER AS field_count
FROM lines
WHERE json_type(doc, if(folder = 'bookings', 'booking_id', 'payment_id')) = 'VARCHAR'
