-- A key for each customer and route: the hash of the three values, each behind its length.
SELECT
    customer_id, origin, destination,
    sha256(
        coalesce(length(customer_id) || ':' || customer_id, '-')
        || coalesce(length(origin) || ':' || origin, '-')
        || coalesce(length(destination) || ':' || destination, '-')
    ) AS surrogate_key,
    count(*) AS booking_rows
FROM bookings
GROUP BY ALL
