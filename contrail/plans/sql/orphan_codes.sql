-- Codes used by flights that the lookups do not know.
SELECT 'airline' AS kind, airline AS code, COUNT(*) AS rows FROM flights
WHERE airline IS NOT NULL AND airline NOT IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'origin_airport', origin_airport, COUNT(*) FROM flights
WHERE origin_airport IS NOT NULL AND origin_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'destination_airport', destination_airport, COUNT(*) FROM flights
WHERE destination_airport IS NOT NULL AND destination_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL) GROUP BY 2
