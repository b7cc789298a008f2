-- Every flight row with a long-haul flag and a day part.
SELECT *, COALESCE(distance > 1000 AND NOT isnan(distance), FALSE) AS is_long_haul,
       CASE WHEN departure_hour >= 6 AND departure_hour < 12 THEN 'Morning'
            WHEN departure_hour >= 12 AND departure_hour < 18 THEN 'Day'
            WHEN departure_hour >= 18 AND departure_hour < 24 THEN 'Evening'
            ELSE 'Night' END AS day_part
FROM flights
