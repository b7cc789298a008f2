-- Volume, cancellations, delays and distance range per directed route.
SELECT origin_airport, destination_airport, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       AVG(departure_delay) AS avg_departure_delay, AVG(arrival_delay) AS avg_arrival_delay,
       MIN(distance) AS min_distance, MAX(distance) AS max_distance
FROM flights WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY 1, 2
