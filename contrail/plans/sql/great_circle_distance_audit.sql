-- Most reported route distance against the haversine distance between the airports.
WITH v AS (
  SELECT origin_airport, destination_airport, distance, COUNT(*) AS n FROM flights
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND distance IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT origin_airport, destination_airport, SUM(n) AS flights,
         arg_max(distance, n * 1e12 - distance) AS reported_distance
  FROM v GROUP BY 1, 2
), c AS (
  SELECT iata_code, any_value(latitude) AS lat, any_value(longitude) AS lon FROM airports
  GROUP BY iata_code HAVING COUNT(*) = 1
), g AS (
  SELECT r.origin_airport, r.destination_airport, r.flights, r.reported_distance,
         2 * 3958.8 * asin(least(1, sqrt(pow(sin(radians(d.lat - o.lat) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2)))) AS great_circle_miles
  FROM r JOIN c o ON r.origin_airport = o.iata_code JOIN c d ON r.destination_airport = d.iata_code
  WHERE o.lat IS NOT NULL AND o.lon IS NOT NULL AND d.lat IS NOT NULL AND d.lon IS NOT NULL
)
SELECT *, CASE WHEN great_circle_miles = 0 THEN NULL
               ELSE (reported_distance - great_circle_miles) / great_circle_miles * 100 END AS deviation_pct
FROM g
