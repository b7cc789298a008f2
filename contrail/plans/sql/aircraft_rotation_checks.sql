-- Route-chain breaks and longest late-aircraft run per aircraft and day of flown legs.
WITH l AS (
  SELECT tail_number, date, origin_airport,
         COALESCE(late_aircraft_delay > 0, FALSE) AS late,
         ROW_NUMBER() OVER w AS rn,
         LAG(destination_airport) OVER w AS prev_dest
  FROM flights
  WHERE tail_number IS NOT NULL AND date IS NOT NULL AND cancelled = 0
  WINDOW w AS (PARTITION BY tail_number, date ORDER BY
    departure_hour NULLS LAST, flight_number NULLS LAST, origin_airport NULLS LAST, destination_airport NULLS LAST,
    ingested_at NULLS LAST, date NULLS LAST, day_of_week NULLS LAST, airline NULLS LAST, tail_number NULLS LAST,
    departure_delay NULLS LAST, distance NULLS LAST, arrival_delay NULLS LAST, diverted NULLS LAST,
    cancelled NULLS LAST, cancellation_reason NULLS LAST, air_system_delay NULLS LAST, security_delay NULLS LAST,
    airline_delay NULLS LAST, late_aircraft_delay NULLS LAST, weather_delay NULLS LAST, arrival_hour NULLS LAST)
), r AS (
  SELECT *, MAX(CASE WHEN NOT late THEN rn END) OVER (PARTITION BY tail_number, date ORDER BY rn
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_ok
  FROM l
)
SELECT tail_number, date, COUNT(*) AS legs,
       COUNT(*) FILTER (WHERE rn > 1 AND COALESCE(origin_airport <> prev_dest, TRUE)) AS breaks,
       COALESCE(MAX(CASE WHEN late THEN rn - COALESCE(last_ok, 0) END), 0)::BIGINT AS longest_late_chain
FROM r GROUP BY 1, 2
