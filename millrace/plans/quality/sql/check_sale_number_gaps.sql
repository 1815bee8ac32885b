-- Places where the transaction numbers don't rise by one.
SELECT
    sale_number,
    lag(sale_number) OVER (ORDER BY sale_number) AS previous_number,
    sale_number - previous_number AS step_size
FROM (
    SELECT transaction_id[2:]::BIGINT AS sale_number
    FROM retail_transactions
    WHERE regexp_full_match(transaction_id, 'T\d{1,18}')
)
QUALIFY step_size <> 1
