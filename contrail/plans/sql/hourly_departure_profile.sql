-- Each origin's departures spread over the hours of the day.
WITH c AS (SELECT origin_airport, departure_hour, COUNT(*) AS departures FROM flights GROUP BY 1, 2)
SELECT origin_airport, departure_hour, departures,
       departures::DOUBLE / SUM(departures) OVER (PARTITION BY origin_airport) * 100 AS share_pct
FROM c
