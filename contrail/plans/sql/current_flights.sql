-- One current row per flight: the latest delivery, ties by the other columns, larger first.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, COUNT(*) OVER k AS versions,
         ROW_NUMBER() OVER (PARTITION BY date, airline, flight_number, origin_airport
           ORDER BY ingested_at DESC NULLS LAST, day_of_week DESC NULLS LAST, tail_number DESC NULLS LAST,
             destination_airport DESC NULLS LAST, departure_delay DESC NULLS LAST, distance DESC NULLS LAST,
             arrival_delay DESC NULLS LAST, diverted DESC NULLS LAST, cancelled DESC NULLS LAST,
             cancellation_reason DESC NULLS LAST, air_system_delay DESC NULLS LAST, security_delay DESC NULLS LAST,
             airline_delay DESC NULLS LAST, late_aircraft_delay DESC NULLS LAST, weather_delay DESC NULLS LAST,
             departure_hour DESC NULLS LAST, arrival_hour DESC NULLS LAST) AS rn
  FROM flights
  WHERE date IS NOT NULL AND airline IS NOT NULL AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
  WINDOW k AS (PARTITION BY date, airline, flight_number, origin_airport)
) WHERE rn = 1
