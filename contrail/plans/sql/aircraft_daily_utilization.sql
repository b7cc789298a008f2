-- Legs, miles, carriers and departure-hour span per aircraft and day.
SELECT tail_number, date, COUNT(*) AS legs,
       COUNT(*) FILTER (WHERE cancelled = 0) AS flown_legs,
       COALESCE(SUM(distance) FILTER (WHERE cancelled = 0), 0)::DOUBLE AS total_distance,
       COUNT(DISTINCT airline) AS airlines,
       MIN(departure_hour) AS first_departure_hour, MAX(departure_hour) AS last_departure_hour
FROM flights WHERE tail_number IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
