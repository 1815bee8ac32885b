-- Bookings per origin in 20 price buckets, with one more at each end.
WITH priced AS (
    SELECT origin, least(greatest(floor(price::DOUBLE / 100) + 1, 0), 21)::INTEGER AS bucket_no
    FROM bookings
    WHERE origin IS NOT NULL AND NOT isnan(price)
),
buckets AS (SELECT origin, unnest(range(22))::INTEGER AS bucket_no FROM (SELECT DISTINCT origin FROM priced))
SELECT origin, bucket_no, count(priced.origin) AS booking_rows
FROM buckets
LEFT JOIN priced USING (origin, bucket_no)
GROUP BY ALL
