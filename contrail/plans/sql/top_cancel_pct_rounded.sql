-- Ten origins with the highest cancellation percentage, rounded exactly before ranking.
WITH g AS (
  SELECT origin_airport, COUNT(*) AS flights, COUNT(*) FILTER (WHERE cancelled = 1) AS c
  FROM loaded_flights GROUP BY origin_airport
)
SELECT origin_airport, flights, ((20000 * c + flights) // (2 * flights))::DOUBLE / 100 AS cancel_pct
FROM g ORDER BY cancel_pct DESC, origin_airport ASC NULLS LAST
LIMIT 10
