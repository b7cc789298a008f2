-- Cancellations and arrival delays per distance band.
SELECT CASE WHEN distance IS NULL OR isnan(distance) THEN 'unknown'
            WHEN distance < 250 THEN 'under 250'
            WHEN distance < 500 THEN '250-499'
            WHEN distance <= 1000 THEN '500-1000'
            WHEN distance <= 2000 THEN '1001-2000'
            ELSE 'over 2000' END AS distance_band,
       COUNT(*) AS flights,
       (COUNT(*) FILTER (WHERE cancelled = 1))::DOUBLE / COUNT(*) * 100 AS cancel_pct,
       AVG(arrival_delay) AS avg_arrival_delay
FROM flights GROUP BY 1
