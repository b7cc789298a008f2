-- Each carrier's monthly flights in 2024 against 2025.
SELECT airline, CAST(month(date) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE year(date) = 2024) AS flights_2024,
       COUNT(*) FILTER (WHERE year(date) = 2025) AS flights_2025,
       CASE WHEN COUNT(*) FILTER (WHERE year(date) = 2024) = 0 THEN NULL
            ELSE (COUNT(*) FILTER (WHERE year(date) = 2025) - COUNT(*) FILTER (WHERE year(date) = 2024))::DOUBLE
                 / COUNT(*) FILTER (WHERE year(date) = 2024) * 100 END AS change_pct
FROM flights WHERE date IS NOT NULL AND year(date) IN (2024, 2025) GROUP BY 1, 2
