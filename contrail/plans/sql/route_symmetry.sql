-- Flights in both directions of every unordered airport pair.
WITH p AS (
  SELECT least(origin_airport, destination_airport) AS airport_a,
         greatest(origin_airport, destination_airport) AS airport_b, origin_airport AS o
  FROM flights
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND origin_airport <> destination_airport
)
SELECT airport_a, airport_b,
       COUNT(*) FILTER (WHERE o = airport_a) AS flights_a_to_b,
       COUNT(*) FILTER (WHERE o = airport_b) AS flights_b_to_a,
       COUNT(*) FILTER (WHERE o = airport_a) - COUNT(*) FILTER (WHERE o = airport_b) AS imbalance
FROM p GROUP BY 1, 2
