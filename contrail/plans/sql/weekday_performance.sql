-- Volume, cancellations and delays per ISO weekday, with stored weekdays that disagree.
SELECT CAST(isodow(date) AS INTEGER) AS weekday, COUNT(*) AS flights,
       (COUNT(*) FILTER (WHERE cancelled = 1))::DOUBLE / COUNT(*) * 100 AS cancel_pct,
       AVG(departure_delay) AS avg_departure_delay,
       COUNT(*) FILTER (WHERE day_of_week IS NOT NULL AND day_of_week <> isodow(date)) AS weekday_mismatches
FROM flights WHERE date IS NOT NULL GROUP BY 1
