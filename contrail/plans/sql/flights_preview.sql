-- First five flight rows in a fixed total order.
SELECT * FROM flights
ORDER BY ingested_at NULLS LAST, date NULLS LAST, airline NULLS LAST, flight_number NULLS LAST,
  origin_airport NULLS LAST, destination_airport NULLS LAST, departure_hour NULLS LAST, day_of_week NULLS LAST,
  tail_number NULLS LAST, departure_delay NULLS LAST, distance NULLS LAST, arrival_delay NULLS LAST,
  diverted NULLS LAST, cancelled NULLS LAST, cancellation_reason NULLS LAST, air_system_delay NULLS LAST,
  security_delay NULLS LAST, airline_delay NULLS LAST, late_aircraft_delay NULLS LAST, weather_delay NULLS LAST,
  arrival_hour NULLS LAST
LIMIT 5
