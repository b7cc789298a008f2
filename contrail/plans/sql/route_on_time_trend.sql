-- Monthly on-time arrivals per route, compared with the same month a year earlier.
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
), monthly AS (
  SELECT origin_airport, destination_airport, CAST(date_trunc('month', date) AS DATE) AS flight_month,
         COUNT(*) AS flights, COUNT(arrival_delay) AS arrivals,
         100.0 * COUNT(*) FILTER (arrival_delay < 15) / NULLIF(COUNT(arrival_delay), 0) AS on_time_pct
  FROM repaired WHERE date IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
  GROUP BY ALL
)
SELECT m.*, p.on_time_pct AS previous_on_time_pct, m.on_time_pct - p.on_time_pct AS change_points
FROM monthly m LEFT JOIN monthly p
  ON m.origin_airport = p.origin_airport AND m.destination_airport = p.destination_airport
 AND p.flight_month = m.flight_month - INTERVAL 12 MONTH
