-- Flights per carrier and origin, per carrier and in total.
SELECT CAST(GROUPING(airline) + GROUPING(origin_airport) AS INTEGER) AS grouping_level,
       airline, origin_airport, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled, AVG(arrival_delay) AS avg_arrival_delay
FROM flights GROUP BY ROLLUP (airline, origin_airport)
