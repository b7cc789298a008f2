-- One row per current flight with repaired codes, derived columns and names.
WITH sightings AS (
  SELECT 'o' AS side, airline, flight_number, distance, origin_airport AS code FROM flights
  UNION SELECT 'd', airline, flight_number, distance, destination_airport FROM flights
), shared AS (
  SELECT n.code AS numeric_code, l.code AS iata_code, COUNT(*) AS c
  FROM sightings n JOIN sightings l USING (side, airline, flight_number, distance)
  WHERE regexp_full_match(n.code, '[0-9]{5}') AND n.code NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)
    AND l.code IN (SELECT iata_code FROM airports)
  GROUP BY ALL
), mapping AS (
  SELECT numeric_code, iata_code FROM shared
  QUALIFY ROW_NUMBER() OVER (PARTITION BY numeric_code ORDER BY c DESC, iata_code) = 1
), repaired AS (
  SELECT f.* REPLACE (COALESCE(o.iata_code, origin_airport) AS origin_airport,
                      COALESCE(d.iata_code, destination_airport) AS destination_airport),
         o.iata_code IS NOT NULL AS origin_repaired, d.iata_code IS NOT NULL AS destination_repaired
  FROM flights f LEFT JOIN mapping o ON origin_airport = o.numeric_code
                 LEFT JOIN mapping d ON destination_airport = d.numeric_code
), latest AS (
  SELECT * FROM (SELECT * REPLACE (upper(trim(airline)) AS airline) FROM repaired) WHERE date IS NOT NULL AND airline IS NOT NULL AND flight_number IS NOT NULL AND origin_airport IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY date, airline, flight_number, origin_airport ORDER BY ingested_at DESC NULLS LAST,
    day_of_week DESC NULLS LAST, tail_number DESC NULLS LAST, destination_airport DESC NULLS LAST,
    departure_delay DESC NULLS LAST, distance DESC NULLS LAST, arrival_delay DESC NULLS LAST, diverted DESC
    NULLS LAST, cancelled DESC NULLS LAST, cancellation_reason DESC NULLS LAST, air_system_delay DESC NULLS
    LAST, security_delay DESC NULLS LAST, airline_delay DESC NULLS LAST, late_aircraft_delay DESC NULLS LAST,
    weather_delay DESC NULLS LAST, departure_hour DESC NULLS LAST, arrival_hour DESC NULLS LAST) = 1
), carriers AS (
  SELECT iata_code, MIN(trim(airline_name)) AS name FROM airlines GROUP BY iata_code
), places AS (
  SELECT iata_code, trim(airport_name) AS name, trim(city) AS city FROM airports
  QUALIFY ROW_NUMBER() OVER (PARTITION BY iata_code ORDER BY trim(airport_name) NULLS LAST, trim(city) NULLS LAST) = 1
)
SELECT f.date, f.day_of_week, f.airline, f.flight_number, f.tail_number, f.origin_airport,
       f.destination_airport, f.departure_delay, f.distance, f.arrival_delay, f.diverted, f.cancelled,
       f.cancellation_reason, f.air_system_delay, f.security_delay, f.airline_delay, f.late_aircraft_delay,
       f.weather_delay, f.departure_hour, f.arrival_hour,
       COALESCE(distance > 1000 AND NOT isnan(distance), FALSE) AS is_long_haul,
       CASE WHEN departure_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN departure_hour BETWEEN 12 AND 17 THEN 'Day'
            WHEN departure_hour BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END AS day_part,
       c.name AS airline_name, o.name AS origin_name, o.city AS origin_city,
       d.name AS destination_name, d.city AS destination_city
FROM latest f LEFT JOIN carriers c ON f.airline = c.iata_code
              LEFT JOIN places o ON f.origin_airport = o.iata_code
              LEFT JOIN places d ON f.destination_airport = d.iata_code
