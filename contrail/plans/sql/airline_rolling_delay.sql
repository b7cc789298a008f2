-- Daily and trailing seven-day arrival delay per carrier.
WITH d AS (
  SELECT airline, date, COUNT(*) AS flights, SUM(arrival_delay) AS s, COUNT(arrival_delay) AS n
  FROM flights WHERE date IS NOT NULL AND airline IS NOT NULL GROUP BY 1, 2
)
SELECT a.airline, a.date, a.flights,
       CASE WHEN a.n = 0 THEN NULL ELSE a.s / a.n END AS avg_arrival_delay,
       SUM(b.flights) AS rolling_7d_flights,
       CASE WHEN SUM(b.n) = 0 THEN NULL ELSE SUM(b.s) / SUM(b.n) END AS rolling_7d_avg_arrival_delay
FROM d a JOIN d b ON a.airline = b.airline AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.airline, a.date, a.flights, a.s, a.n
