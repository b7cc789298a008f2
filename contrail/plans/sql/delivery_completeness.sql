-- Flights per carrier and day of 2024 and 2025 against the mean of the same weekday in the four weeks before.
WITH received AS (
  SELECT DISTINCT upper(trim(airline)) AS airline, date, flight_number, origin_airport
  FROM flights
  WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    AND airline IS NOT NULL AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
), daily AS (
  SELECT airline, date, COUNT(*) AS n FROM received GROUP BY ALL
), calendar AS (
  SELECT airline, CAST(day AS DATE) AS date
  FROM (SELECT DISTINCT airline FROM received), generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(day)
), filled AS (
  SELECT airline, date, COALESCE(n, 0) AS flights FROM calendar LEFT JOIN daily USING (airline, date)
), compared AS (
  SELECT f.airline, f.date, f.flights, AVG(b.flights) AS usual_flights
  FROM filled f LEFT JOIN filled b ON b.airline = f.airline AND f.date - b.date IN (7, 14, 21, 28)
  GROUP BY ALL
)
SELECT airline, date, flights, usual_flights, flights / NULLIF(usual_flights, 0) * 100 AS completeness_pct FROM compared
