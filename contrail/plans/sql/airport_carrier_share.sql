-- Carrier shares of departures and concentration index per origin airport.
WITH c AS (
  SELECT origin_airport, airline, COUNT(*) AS departures FROM flights
  WHERE origin_airport IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, departures::DOUBLE / SUM(departures) OVER (PARTITION BY origin_airport) * 100 AS share_pct FROM c
)
SELECT origin_airport, airline, departures, share_pct,
       SUM(share_pct * share_pct) OVER (PARTITION BY origin_airport) AS airport_hhi
FROM s
