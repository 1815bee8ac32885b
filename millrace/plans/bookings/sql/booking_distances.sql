-- Each booking's great-circle distance on a sphere of radius 6371 km.
WITH flights AS (
    SELECT
        booking_id, origin, destination,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
            AS haversine
    FROM bookings
    LEFT JOIN airports AS a ON a.airport_code = origin
    LEFT JOIN airports AS b ON b.airport_code = destination
)
SELECT
    booking_id, origin, destination,
    2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS distance_km,
    distance_km / 1.609344 AS distance_mi
FROM flights
