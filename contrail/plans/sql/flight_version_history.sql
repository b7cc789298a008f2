-- Every version of every flight: records in order of arrival that change a fact.
WITH records AS (
  SELECT * FROM flights WHERE date IS NOT NULL AND airline IS NOT NULL AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY date, airline, flight_number, origin_airport, ingested_at ORDER BY
    day_of_week DESC NULLS LAST, tail_number DESC NULLS LAST, destination_airport DESC NULLS LAST,
    departure_delay DESC NULLS LAST, distance DESC NULLS LAST, arrival_delay DESC NULLS LAST, diverted DESC
    NULLS LAST, cancelled DESC NULLS LAST, cancellation_reason DESC NULLS LAST, air_system_delay DESC NULLS
    LAST, security_delay DESC NULLS LAST, airline_delay DESC NULLS LAST, late_aircraft_delay DESC NULLS LAST,
    weather_delay DESC NULLS LAST, departure_hour DESC NULLS LAST, arrival_hour DESC NULLS LAST) = 1
), placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date, airline, flight_number, origin_airport ORDER BY ingested_at) AS place FROM records
), compared AS (
  SELECT r.*, CASE WHEN r.place = 1 THEN [] ELSE list_filter([
    CASE WHEN r.day_of_week IS DISTINCT FROM p.day_of_week THEN 'day_of_week' END, CASE WHEN r.tail_number IS
    DISTINCT FROM p.tail_number THEN 'tail_number' END, CASE WHEN r.destination_airport IS DISTINCT FROM
    p.destination_airport THEN 'destination_airport' END, CASE WHEN r.departure_delay IS DISTINCT FROM
    p.departure_delay THEN 'departure_delay' END, CASE WHEN r.distance IS DISTINCT FROM p.distance THEN
    'distance' END, CASE WHEN r.arrival_delay IS DISTINCT FROM p.arrival_delay THEN 'arrival_delay' END, CASE
    WHEN r.diverted IS DISTINCT FROM p.diverted THEN 'diverted' END, CASE WHEN r.cancelled IS DISTINCT FROM
    p.cancelled THEN 'cancelled' END, CASE WHEN r.cancellation_reason IS DISTINCT FROM p.cancellation_reason
    THEN 'cancellation_reason' END, CASE WHEN r.air_system_delay IS DISTINCT FROM p.air_system_delay THEN
    'air_system_delay' END, CASE WHEN r.security_delay IS DISTINCT FROM p.security_delay THEN 'security_delay'
    END, CASE WHEN r.airline_delay IS DISTINCT FROM p.airline_delay THEN 'airline_delay' END, CASE WHEN
    r.late_aircraft_delay IS DISTINCT FROM p.late_aircraft_delay THEN 'late_aircraft_delay' END, CASE WHEN
    r.weather_delay IS DISTINCT FROM p.weather_delay THEN 'weather_delay' END, CASE WHEN r.departure_hour IS
    DISTINCT FROM p.departure_hour THEN 'departure_hour' END, CASE WHEN r.arrival_hour IS DISTINCT FROM
    p.arrival_hour THEN 'arrival_hour' END
  ], lambda c: c IS NOT NULL) END AS changed_columns
  FROM placed r LEFT JOIN placed p
    ON r.date = p.date AND r.airline = p.airline AND r.flight_number = p.flight_number AND r.origin_airport = p.origin_airport
   AND p.place = r.place - 1
)
SELECT date, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport,
       departure_delay, distance, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay,
       security_delay, airline_delay, late_aircraft_delay, weather_delay, departure_hour, arrival_hour,
       ROW_NUMBER() OVER flight AS version, ingested_at AS valid_from, LEAD(ingested_at) OVER flight AS valid_to, changed_columns
FROM compared WHERE place = 1 OR len(changed_columns) > 0
WINDOW flight AS (PARTITION BY date, airline, flight_number, origin_airport ORDER BY ingested_at)
