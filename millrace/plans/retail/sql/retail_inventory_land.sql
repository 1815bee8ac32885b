-- The first message of each stock movement on the topic.
WITH decoded AS (
    SELECT
        message_id,
        decode(attributes['inventory_id'][1]) AS inventory_id,
        decode(attributes['product_id'][1]) AS product_id,
        CASE WHEN regexp_full_match(decode(attributes['event_timestamp'][1]), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(decode(attributes['event_timestamp'][1]), '%Y-%m-%d %H:%M:%S') END AS event_time,
        CASE WHEN regexp_full_match(decode(attributes['quantity_change'][1]), ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN try_cast(trunc(decode(attributes['quantity_change'][1])::DOUBLE) AS INTEGER) END AS quantity_change,
        decode(attributes['store_id'][1]) AS store_id
    FROM topic_envelopes
    WHERE topic = 'inventory'
)
SELECT * EXCLUDE (message_id)
FROM decoded
WHERE inventory_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY inventory_id, event_time ORDER BY message_id) = 1
