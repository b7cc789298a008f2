-- One row per listed carrier with volume, delay, cancellations and flying hours.
WITH s AS (
  SELECT airline, COUNT(*) AS flights, AVG((departure_delay + arrival_delay) / 2) AS avg_delay,
         COUNT(*) FILTER (WHERE cancelled = 1) AS c, SUM(distance) AS miles
  FROM flights GROUP BY airline
)
SELECT a.iata_code, a.airline_name, COALESCE(s.flights, 0) AS flights, s.avg_delay,
       s.c::DOUBLE / s.flights * 100 AS cancel_pct,
       COALESCE(ROUND(s.miles / 500, 2), 0)::DOUBLE AS flight_time_hours
FROM airlines a LEFT JOIN s ON a.iata_code = s.airline
