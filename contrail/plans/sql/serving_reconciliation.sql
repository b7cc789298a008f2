-- Flights on which the serving table and the current flights disagree, and flights it holds more than once.
WITH latest AS (
  SELECT * FROM flights WHERE date IS NOT NULL AND airline IS NOT NULL AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY date, airline, flight_number, origin_airport ORDER BY ingested_at DESC NULLS LAST,
    day_of_week DESC NULLS LAST, tail_number DESC NULLS LAST, destination_airport DESC NULLS LAST,
    departure_delay DESC NULLS LAST, distance DESC NULLS LAST, arrival_delay DESC NULLS LAST, diverted DESC
    NULLS LAST, cancelled DESC NULLS LAST, cancellation_reason DESC NULLS LAST, air_system_delay DESC NULLS
    LAST, security_delay DESC NULLS LAST, airline_delay DESC NULLS LAST, late_aircraft_delay DESC NULLS LAST,
    weather_delay DESC NULLS LAST, departure_hour DESC NULLS LAST, arrival_hour DESC NULLS LAST) = 1
), source AS (
  SELECT * REPLACE (
    CAST(CAST(departure_delay AS FLOAT) AS DOUBLE) AS departure_delay, CAST(CAST(distance AS FLOAT) AS DOUBLE)
    AS distance, CAST(CAST(arrival_delay AS FLOAT) AS DOUBLE) AS arrival_delay, CAST(CAST(air_system_delay AS
    FLOAT) AS DOUBLE) AS air_system_delay, CAST(CAST(security_delay AS FLOAT) AS DOUBLE) AS security_delay,
    CAST(CAST(airline_delay AS FLOAT) AS DOUBLE) AS airline_delay, CAST(CAST(late_aircraft_delay AS FLOAT) AS
    DOUBLE) AS late_aircraft_delay, CAST(CAST(weather_delay AS FLOAT) AS DOUBLE) AS weather_delay)
  FROM latest
  WHERE COALESCE(length(airline) <= 10, TRUE) AND COALESCE(length(origin_airport) <= 10, TRUE) AND
    COALESCE(length(destination_airport) <= 10, TRUE) AND COALESCE(length(tail_number) <= 20, TRUE) AND
    COALESCE(length(cancellation_reason) <= 1, TRUE)
), held AS (
  SELECT * FROM loaded_flights WHERE date IS NOT NULL AND airline IS NOT NULL AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
), compared AS (
  SELECT COALESCE(s.date, h.date) AS date, COALESCE(s.airline, h.airline) AS airline, COALESCE(s.flight_number, h.flight_number) AS flight_number, COALESCE(s.origin_airport, h.origin_airport) AS origin_airport,
         s.date IS NOT NULL AS expected, h.date IS NOT NULL AS loaded,
         s.day_of_week IS DISTINCT FROM h.day_of_week AS day_of_week,
         s.tail_number IS DISTINCT FROM h.tail_number AS tail_number, s.destination_airport IS DISTINCT FROM
         h.destination_airport AS destination_airport, s.departure_delay IS DISTINCT FROM h.departure_delay AS
         departure_delay, s.distance IS DISTINCT FROM h.distance AS distance, s.arrival_delay IS DISTINCT FROM
         h.arrival_delay AS arrival_delay, s.diverted IS DISTINCT FROM h.diverted AS diverted, s.cancelled IS
         DISTINCT FROM h.cancelled AS cancelled, s.cancellation_reason IS DISTINCT FROM h.cancellation_reason AS
         cancellation_reason, s.air_system_delay IS DISTINCT FROM h.air_system_delay AS air_system_delay,
         s.security_delay IS DISTINCT FROM h.security_delay AS security_delay, s.airline_delay IS DISTINCT FROM
         h.airline_delay AS airline_delay, s.late_aircraft_delay IS DISTINCT FROM h.late_aircraft_delay AS
         late_aircraft_delay, s.weather_delay IS DISTINCT FROM h.weather_delay AS weather_delay,
         s.departure_hour IS DISTINCT FROM h.departure_hour AS departure_hour, s.arrival_hour IS DISTINCT FROM
         h.arrival_hour AS arrival_hour
  FROM source s FULL JOIN held h ON s.date = h.date AND s.airline = h.airline AND s.flight_number = h.flight_number AND s.origin_airport = h.origin_airport
), counted AS (
  SELECT date, airline, flight_number, origin_airport, bool_or(expected) AS expected, COUNT(*) FILTER (loaded) AS serving_rows, list_filter([
    CASE WHEN bool_or(day_of_week) THEN 'day_of_week' END, CASE WHEN bool_or(tail_number) THEN 'tail_number'
    END, CASE WHEN bool_or(destination_airport) THEN 'destination_airport' END, CASE WHEN
    bool_or(departure_delay) THEN 'departure_delay' END, CASE WHEN bool_or(distance) THEN 'distance' END, CASE
    WHEN bool_or(arrival_delay) THEN 'arrival_delay' END, CASE WHEN bool_or(diverted) THEN 'diverted' END, CASE
    WHEN bool_or(cancelled) THEN 'cancelled' END, CASE WHEN bool_or(cancellation_reason) THEN
    'cancellation_reason' END, CASE WHEN bool_or(air_system_delay) THEN 'air_system_delay' END, CASE WHEN
    bool_or(security_delay) THEN 'security_delay' END, CASE WHEN bool_or(airline_delay) THEN 'airline_delay'
    END, CASE WHEN bool_or(late_aircraft_delay) THEN 'late_aircraft_delay' END, CASE WHEN bool_or(weather_delay)
    THEN 'weather_delay' END, CASE WHEN bool_or(departure_hour) THEN 'departure_hour' END, CASE WHEN
    bool_or(arrival_hour) THEN 'arrival_hour' END
  ], lambda c: c IS NOT NULL) AS differing
  FROM compared GROUP BY date, airline, flight_number, origin_airport
), judged AS (
  SELECT *, CASE WHEN serving_rows = 0 THEN 'missing' WHEN NOT expected THEN 'unexpected'
                 WHEN len(differing) > 0 THEN 'stale' ELSE 'current' END AS status
  FROM counted
)
SELECT date, airline, flight_number, origin_airport, status, serving_rows, CASE WHEN status = 'stale' THEN differing ELSE [] END AS differing_columns
FROM judged WHERE status <> 'current' OR serving_rows > 1
