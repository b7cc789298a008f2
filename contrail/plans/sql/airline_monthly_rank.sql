-- Carriers ranked within each month by on-time arrival rate.
WITH m AS (
  SELECT date_trunc('month', date)::DATE AS flight_month, airline,
         COUNT(arrival_delay) AS arrivals,
         (COUNT(*) FILTER (WHERE arrival_delay < 15))::DOUBLE / COUNT(arrival_delay) * 100 AS on_time_pct
  FROM flights WHERE date IS NOT NULL AND airline IS NOT NULL
  GROUP BY 1, 2 HAVING COUNT(arrival_delay) > 0
)
SELECT flight_month, airline, arrivals, on_time_pct,
       CAST(RANK() OVER (PARTITION BY flight_month ORDER BY on_time_pct DESC) AS INTEGER) AS rank
FROM m
