-- Each carrier's departure delays in fifteen-minute buckets.
WITH c AS (
  SELECT airline,
         CAST(CASE WHEN departure_delay >= 240 THEN 240 ELSE floor(departure_delay / 15) * 15 END AS INTEGER) AS bucket_start,
         COUNT(*) AS flights
  FROM flights WHERE departure_delay IS NOT NULL GROUP BY 1, 2
)
SELECT airline, bucket_start, flights,
       flights::DOUBLE / SUM(flights) OVER (PARTITION BY airline) * 100 AS share_pct
FROM c
