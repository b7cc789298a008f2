-- Late-aircraft minutes by the airport of the leg that the delay comes from, found by walking back leg by leg.
WITH RECURSIVE legs AS (
  SELECT tail_number, date, origin_airport, late_aircraft_delay,
         COALESCE(late_aircraft_delay > 0, FALSE) AS held_up,
         ROW_NUMBER() OVER w AS leg,
         COALESCE(origin_airport = LAG(destination_airport) OVER w, FALSE) AS linked
  FROM clean_flight_mart WHERE cancelled = 0 AND tail_number IS NOT NULL
  WINDOW w AS (PARTITION BY tail_number, date ORDER BY CASE departure_hour WHEN 24 THEN 0 ELSE departure_hour END NULLS LAST,
               flight_number NULLS LAST, origin_airport NULLS LAST, airline NULLS LAST)
), walk AS (
  SELECT tail_number, date, leg AS held_leg, late_aircraft_delay AS minutes, leg, held_up, linked, origin_airport
  FROM legs WHERE held_up
  UNION ALL
  SELECT w.tail_number, w.date, w.held_leg, w.minutes, p.leg, p.held_up, p.linked, p.origin_airport
  FROM walk w JOIN legs p ON p.tail_number = w.tail_number AND p.date = w.date AND p.leg = w.leg - 1
  WHERE w.held_up AND w.linked
), ends AS (
  SELECT tail_number, date, minutes, leg, CASE WHEN NOT held_up THEN origin_airport END AS source_airport
  FROM walk WHERE NOT held_up OR NOT linked
)
SELECT source_airport, COUNT(DISTINCT (tail_number, date, leg)) FILTER (source_airport IS NOT NULL) AS source_legs,
       COUNT(*) AS held_up_legs, SUM(minutes) AS late_minutes
FROM ends GROUP BY source_airport
