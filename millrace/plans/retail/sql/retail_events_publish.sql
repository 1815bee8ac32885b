-- One envelope for each sales or inventory line that isn't blank.
WITH lines AS (
    SELECT folder AS topic, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder IN ('sales', 'inventory') AND regexp_matches(line_text, '\S')
),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(doc ->> 'timestamp', '%Y-%m-%d %H:%M:%S') END AS event_timestamp,
        CASE WHEN json_type(doc, 'quantity') LIKE '%INT' THEN try_cast(doc ->> 'quantity' AS INTEGER) END AS quantity,
        CASE WHEN json_type(doc, 'unit_price') LIKE '%INT' THEN try_cast(doc ->> 'unit_price' AS INTEGER) END AS price,
        CASE WHEN json_type(doc, 'quantity_change') LIKE '%INT' THEN try_cast(doc ->> 'quantity_change' AS INTEGER) END
            AS change
    FROM lines
),
envelopes AS (
    SELECT
        topic,
        event_timestamp,
        ['transaction_id', 'product_id', 'timestamp', 'quantity', 'unit_price', 'store_id'] AS names,
        [doc ->> 'transaction_id', doc ->> 'product_id', event_timestamp::TEXT, quantity::TEXT, price::TEXT,
            doc ->> 'store_id'] AS texts
    FROM typed
    WHERE topic = 'sales'
    UNION ALL
    SELECT
        topic,
        event_timestamp,
        ['inventory_id', 'product_id', 'timestamp', 'quantity_change', 'store_id'],
        [doc ->> 'inventory_id', doc ->> 'product_id', event_timestamp::TEXT, change::TEXT, doc ->> 'store_id']
    FROM typed
    WHERE topic = 'inventory'
)
SELECT
    topic,
    texts[1] AS message_key,
    event_timestamp,
    '{' || array_to_string([name || ' -> ' || coalesce(texts[place], 'null') FOR name, place IN names], ', ') || '}'
        AS payload,
    array_to_string(
        [
            if(name = 'timestamp', 'event_timestamp', name) || '=' || coalesce(texts[place], 'null')
            FOR name, place IN names
        ],
        ';'
    ) AS attribute_text
FROM envelopes
