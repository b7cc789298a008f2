-- Arriving records per UTC hour.
SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS window_start, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled,
       COUNT(*) FILTER (WHERE date IS NOT NULL AND date_diff('day', date, CAST(timezone('UTC', ingested_at) AS DATE)) > 2) AS late_rows,
       COUNT(DISTINCT date) AS flight_dates
FROM flights GROUP BY 1
