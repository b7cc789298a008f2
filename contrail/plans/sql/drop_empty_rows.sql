-- Flight rows with at least one fact value that is neither NULL nor NaN.
SELECT * FROM flights
WHERE NOT (date IS NULL AND day_of_week IS NULL AND airline IS NULL AND flight_number IS NULL
    AND tail_number IS NULL AND origin_airport IS NULL AND destination_airport IS NULL
    AND (departure_delay IS NULL OR isnan(departure_delay)) AND (distance IS NULL OR isnan(distance))
    AND (arrival_delay IS NULL OR isnan(arrival_delay)) AND diverted IS NULL AND cancelled IS NULL
    AND cancellation_reason IS NULL AND (air_system_delay IS NULL OR isnan(air_system_delay))
    AND (security_delay IS NULL OR isnan(security_delay)) AND (airline_delay IS NULL OR isnan(airline_delay))
    AND (late_aircraft_delay IS NULL OR isnan(late_aircraft_delay)) AND (weather_delay IS NULL OR isnan(weather_delay))
    AND departure_hour IS NULL AND arrival_hour IS NULL)
