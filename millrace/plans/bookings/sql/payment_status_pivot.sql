-- Payments per day and method, counted by status.
SELECT
    payment_time::DATE AS payment_date,
    payment_method,
    count(*) FILTER (payment_status = 'Settled') AS n_settled,
    count(*) FILTER (payment_status = 'Declined') AS n_declined,
    count(*) FILTER (payment_status = 'Opened') AS n_opened,
    count(*) FILTER (payment_status = 'In review') AS n_in_review,
    n_declined / count(*) AS avg_declined
FROM payments
GROUP BY payment_date, payment_method
