-- Monthly volume, cancellations, diversions, on-time rate and arrival delay per carrier.
SELECT airline, date_trunc('month', date)::DATE AS flight_month,
       COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled,
       COUNT(*) FILTER (WHERE diverted = 1) AS diverted,
       COUNT(arrival_delay) AS arrivals,
       COUNT(*) FILTER (WHERE arrival_delay < 15) AS on_time,
       CASE WHEN COUNT(arrival_delay) = 0 THEN NULL
            ELSE (COUNT(*) FILTER (WHERE arrival_delay < 15))::DOUBLE / COUNT(arrival_delay) * 100 END AS on_time_pct,
       AVG(arrival_delay) AS avg_arrival_delay
FROM flights WHERE date IS NOT NULL
GROUP BY 1, 2
