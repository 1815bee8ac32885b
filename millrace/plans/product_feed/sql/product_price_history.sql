-- The periods during which each product's price stayed the same.
WITH changes AS (
    SELECT id, last_update AS valid_from, max(price) AS price
    FROM product_feed
    WHERE id IS NOT NULL AND last_update IS NOT NULL AND price IS NOT NULL
    GROUP BY id, last_update
    QUALIFY max(price) IS DISTINCT FROM lag(max(price)) OVER (PARTITION BY id ORDER BY last_update)
)
SELECT
    id,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    price,
    row_number() OVER in_time::INTEGER AS version_no
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from)
