-- Per-carrier totals after the whole stream has arrived.
SELECT airline, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE departure_delay IS NOT NULL AND arrival_delay IS NOT NULL) AS measured_flights,
       AVG((departure_delay + arrival_delay) / 2) AS avg_delay
FROM flights GROUP BY airline
