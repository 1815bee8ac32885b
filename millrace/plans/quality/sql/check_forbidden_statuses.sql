-- Payments with a status that must not occur.
SELECT * FROM payments WHERE payment_status IN ('Test', 'Unknown', '')
