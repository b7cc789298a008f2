-- Airports reachable nonstop and within two legs, per origin.
WITH e AS (
  SELECT DISTINCT origin_airport AS a, destination_airport AS b FROM flights
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND origin_airport <> destination_airport
), r AS (
  SELECT a, b FROM e UNION SELECT e1.a, e2.b FROM e e1 JOIN e e2 ON e1.b = e2.a WHERE e2.b <> e1.a
)
SELECT e.a AS origin_airport, COUNT(DISTINCT e.b) AS direct_destinations,
       (SELECT COUNT(*) FROM r WHERE r.a = e.a) AS within_two_legs
FROM e GROUP BY e.a
