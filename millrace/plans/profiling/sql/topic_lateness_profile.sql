-- Per topic and allowed lateness, the keyed events that lie at least that far behind an earlier message's.
WITH decoded AS (
    SELECT
        topic,
        message_id,
        CASE WHEN regexp_full_match(decode(attributes['event_timestamp'][1]), '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN epoch_us(try_strptime(decode(attributes['event_timestamp'][1]), '%Y-%m-%d %H:%M:%S')) END AS micros
    FROM topic_envelopes
    JOIN (
        VALUES
            ('sales', 'transaction_id'),
            ('inventory', 'inventory_id'),
            ('bookings', 'booking_id'),
            ('payments', 'payment_id')
    ) kinds(topic, own_id) USING (topic)
    WHERE attributes[own_id][1] IS NOT NULL
),
events AS (
    SELECT
        topic,
        max(micros) OVER (PARTITION BY topic ORDER BY message_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) - micros
            AS micros_behind
    FROM decoded
    WHERE micros IS NOT NULL
)
SELECT
    topic,
    count(*) AS dated_rows,
    lateness_seconds,
    count(*) FILTER (micros_behind >= lateness_seconds * 1e6) AS late_rows,
    late_rows / dated_rows AS late_share
FROM (SELECT *, unnest([1, 60, 3600, 86400, 604800]) AS lateness_seconds FROM events)
GROUP BY topic, lateness_seconds
