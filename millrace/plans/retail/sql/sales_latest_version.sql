-- The newest row of each transaction.
SELECT *
FROM retail_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY event_time DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST,
        product_id DESC NULLS LAST, store_id DESC NULLS LAST
) = 1
