-- NULL count of every column of the flight table.
SELECT position::INTEGER AS position, column_name, null_count::BIGINT AS null_count FROM (
  SELECT 1 AS position, 'date' AS column_name, COUNT(*) FILTER (WHERE date IS NULL) AS null_count FROM flights
  UNION ALL SELECT 2, 'day_of_week', COUNT(*) FILTER (WHERE day_of_week IS NULL) FROM flights
  UNION ALL SELECT 3, 'airline', COUNT(*) FILTER (WHERE airline IS NULL) FROM flights
  UNION ALL SELECT 4, 'flight_number', COUNT(*) FILTER (WHERE flight_number IS NULL) FROM flights
  UNION ALL SELECT 5, 'tail_number', COUNT(*) FILTER (WHERE tail_number IS NULL) FROM flights
  UNION ALL SELECT 6, 'origin_airport', COUNT(*) FILTER (WHERE origin_airport IS NULL) FROM flights
  UNION ALL SELECT 7, 'destination_airport', COUNT(*) FILTER (WHERE destination_airport IS NULL) FROM flights
  UNION ALL SELECT 8, 'departure_delay', COUNT(*) FILTER (WHERE departure_delay IS NULL) FROM flights
  UNION ALL SELECT 9, 'distance', COUNT(*) FILTER (WHERE distance IS NULL) FROM flights
  UNION ALL SELECT 10, 'arrival_delay', COUNT(*) FILTER (WHERE arrival_delay IS NULL) FROM flights
  UNION ALL SELECT 11, 'diverted', COUNT(*) FILTER (WHERE diverted IS NULL) FROM flights
  UNION ALL SELECT 12, 'cancelled', COUNT(*) FILTER (WHERE cancelled IS NULL) FROM flights
  UNION ALL SELECT 13, 'cancellation_reason', COUNT(*) FILTER (WHERE cancellation_reason IS NULL) FROM flights
  UNION ALL SELECT 14, 'air_system_delay', COUNT(*) FILTER (WHERE air_system_delay IS NULL) FROM flights
  UNION ALL SELECT 15, 'security_delay', COUNT(*) FILTER (WHERE security_delay IS NULL) FROM flights
  UNION ALL SELECT 16, 'airline_delay', COUNT(*) FILTER (WHERE airline_delay IS NULL) FROM flights
  UNION ALL SELECT 17, 'late_aircraft_delay', COUNT(*) FILTER (WHERE late_aircraft_delay IS NULL) FROM flights
  UNION ALL SELECT 18, 'weather_delay', COUNT(*) FILTER (WHERE weather_delay IS NULL) FROM flights
  UNION ALL SELECT 19, 'departure_hour', COUNT(*) FILTER (WHERE departure_hour IS NULL) FROM flights
  UNION ALL SELECT 20, 'arrival_hour', COUNT(*) FILTER (WHERE arrival_hour IS NULL) FROM flights
  UNION ALL SELECT 21, 'ingested_at', COUNT(*) FILTER (WHERE ingested_at IS NULL) FROM flights
)
