-- One row per listed airport with traffic, cancellations, delay and busiest carrier.
WITH d AS (
  SELECT origin_airport AS code, COUNT(*) AS departures, COUNT(*) FILTER (WHERE cancelled = 1) AS c,
         AVG(departure_delay) AS avg_departure_delay
  FROM flights WHERE origin_airport IS NOT NULL GROUP BY 1
), a AS (
  SELECT destination_airport AS code, COUNT(*) AS arrivals FROM flights
  WHERE destination_airport IS NOT NULL GROUP BY 1
), t AS (
  SELECT origin_airport AS code, airline, COUNT(*) AS n FROM flights
  WHERE origin_airport IS NOT NULL AND airline IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT code, airline AS top_airline FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY code ORDER BY n DESC, airline) AS rn FROM t) WHERE rn = 1
)
SELECT p.iata_code, p.airport_name, p.city, COALESCE(d.departures, 0) AS departures,
       COALESCE(a.arrivals, 0) AS arrivals, d.c::DOUBLE / d.departures * 100 AS cancel_pct,
       d.avg_departure_delay, top.top_airline
FROM airports p LEFT JOIN d ON p.iata_code = d.code LEFT JOIN a ON p.iata_code = a.code
LEFT JOIN top ON p.iata_code = top.code
