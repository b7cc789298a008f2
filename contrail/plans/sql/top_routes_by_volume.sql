-- The twenty busiest directed routes.
SELECT origin_airport, destination_airport, COUNT(*) AS flights, AVG(arrival_delay) AS avg_arrival_delay
FROM flights WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY 1, 2 ORDER BY flights DESC, origin_airport, destination_airport LIMIT 20
