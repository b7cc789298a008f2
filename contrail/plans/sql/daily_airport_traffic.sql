-- Departures and arrivals per airport and day.
WITH e AS (
  SELECT origin_airport AS airport, date, 1 AS dep, 0 AS arr FROM flights WHERE date IS NOT NULL
  UNION ALL
  SELECT destination_airport, date, 0, 1 FROM flights WHERE date IS NOT NULL
)
SELECT airport, date, SUM(dep)::BIGINT AS departures, SUM(arr)::BIGINT AS arrivals
FROM e WHERE airport IS NOT NULL GROUP BY 1, 2
