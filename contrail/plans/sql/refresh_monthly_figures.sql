-- Monthly figures from the current flights of all records, beside those from records that arrived before July 2025.
WITH latest AS (
  SELECT run, f.* FROM flights f, (VALUES (1), (2)) runs(run)
  WHERE (run = 2 OR ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
    AND date IS NOT NULL AND airline IS NOT NULL AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY run, date, airline, flight_number, origin_airport ORDER BY ingested_at DESC NULLS LAST,
    day_of_week DESC NULLS LAST, tail_number DESC NULLS LAST, destination_airport DESC NULLS LAST,
    departure_delay DESC NULLS LAST, distance DESC NULLS LAST, arrival_delay DESC NULLS LAST, diverted DESC
    NULLS LAST, cancelled DESC NULLS LAST) = 1
), figures AS (
  SELECT run, airline, CAST(date_trunc('month', date) AS DATE) AS flight_month, COUNT(*) AS flights,
         COUNT(*) FILTER (cancelled = 1) AS cancelled, COUNT(arrival_delay) AS arrivals,
         COUNT(*) FILTER (arrival_delay < 15) AS on_time
  FROM latest GROUP BY ALL
)
SELECT n.airline, n.flight_month, n.flights, n.cancelled, n.arrivals, n.on_time,
       p.flights AS previous_flights, p.cancelled AS previous_cancelled,
       p.arrivals AS previous_arrivals, p.on_time AS previous_on_time,
       CASE WHEN p.run IS NULL THEN 'new'
            WHEN (n.flights, n.cancelled, n.arrivals, n.on_time) <> (p.flights, p.cancelled, p.arrivals, p.on_time) THEN 'restated'
            ELSE 'unchanged' END AS status
FROM (FROM figures WHERE run = 2) n LEFT JOIN (FROM figures WHERE run = 1) p
  ON n.airline = p.airline AND n.flight_month = p.flight_month
