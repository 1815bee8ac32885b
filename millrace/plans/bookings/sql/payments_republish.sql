-- One JSON message for each stored payment, with a null key if it has no id.
SELECT
    payment_id AS message_key,
    json_object(
        'payment_id', payment_id,
        'booking_id', booking_id,
        'payment_time', strftime(payment_time, '%Y-%m-%d %H:%M:%S'),
        'payment_method', payment_method,
        'payment_status', payment_status
    )::TEXT AS payload
FROM payments
