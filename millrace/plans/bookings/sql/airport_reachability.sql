-- The fewest legs between airports, found one leg at a time.
WITH RECURSIVE routes AS (
    SELECT DISTINCT origin, destination
    FROM bookings
    WHERE origin <> destination
        AND origin IN (SELECT airport_code FROM airports)
        AND destination IN (SELECT airport_code FROM airports)
),
reached (origin, destination, fewest_legs) USING KEY (origin, destination) AS (
    SELECT origin, destination, 1 FROM routes
    UNION ALL
    SELECT DISTINCT reached.origin, routes.destination, reached.fewest_legs + 1
    FROM reached
    JOIN routes ON routes.origin = reached.destination AND routes.destination <> reached.origin
    ANTI JOIN recurring.reached AS known ON known.origin = reached.origin AND known.destination = routes.destination
)
SELECT * FROM reached
