-- Each carrier's mean delay against the flights of all others from the same airport in the same part of the day.
WITH measured AS (
  SELECT airline, airline_name, origin_airport, day_part, (departure_delay + arrival_delay) / 2 AS delay
  FROM clean_flight_mart WHERE departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
), peers AS (
  SELECT a.airline, a.origin_airport, a.day_part, AVG(b.delay) AS expected
  FROM (SELECT DISTINCT airline, origin_airport, day_part FROM measured) a
  JOIN measured b ON a.origin_airport = b.origin_airport AND a.day_part = b.day_part AND a.airline <> b.airline
  GROUP BY ALL
)
SELECT airline, airline_name, COUNT(*) AS flights, COUNT(expected) AS compared_flights,
       AVG(delay) FILTER (expected IS NOT NULL) AS avg_delay, AVG(expected) AS expected_delay,
       AVG(delay) FILTER (expected IS NOT NULL) - AVG(expected) AS excess_delay
FROM measured LEFT JOIN peers USING (airline, origin_airport, day_part)
GROUP BY airline, airline_name
