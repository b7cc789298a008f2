-- The derived columns of every flight beside their sources.
SELECT date, airline, origin_airport, destination_airport, distance,
       COALESCE(distance > 1000 AND NOT isnan(distance), FALSE) AS is_long_haul, departure_hour,
       CASE WHEN departure_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN departure_hour BETWEEN 12 AND 17 THEN 'Day'
            WHEN departure_hour BETWEEN 18 AND 23 THEN 'Evening' ELSE 'Night' END AS day_part
FROM flights
