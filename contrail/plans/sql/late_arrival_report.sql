-- Late-delivered flight records per flight month.
WITH l AS (
  SELECT date_trunc('month', date)::DATE AS flight_month,
         date_diff('day', date, CAST(timezone('UTC', ingested_at) AS DATE)) AS days_late
  FROM flights WHERE date IS NOT NULL
)
SELECT flight_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE days_late > 2) AS late_rows,
       (COUNT(*) FILTER (WHERE days_late > 2))::DOUBLE / COUNT(*) * 100 AS late_pct,
       CAST(MAX(days_late) AS INTEGER) AS max_days_late
FROM l GROUP BY 1 ORDER BY 1
