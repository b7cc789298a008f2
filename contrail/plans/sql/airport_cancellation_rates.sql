-- Cancellation percentage of every origin airport, with its name.
WITH g AS (
  SELECT origin_airport, COUNT(*) AS total_flights,
         COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled_flights
  FROM flights GROUP BY origin_airport
)
SELECT g.origin_airport, a.airport_name, g.total_flights, g.cancelled_flights,
       g.cancelled_flights::DOUBLE / g.total_flights * 100 AS cancellation_percentage
FROM g LEFT JOIN airports a ON g.origin_airport = a.iata_code
ORDER BY cancellation_percentage DESC NULLS LAST, g.origin_airport ASC NULLS LAST, a.airport_name ASC NULLS LAST
