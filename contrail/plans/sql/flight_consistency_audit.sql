-- Rows breaking each of the ten consistency rules.
WITH r AS (
  SELECT *,
    (date IS NULL AND day_of_week IS NULL AND airline IS NULL AND flight_number IS NULL AND tail_number IS NULL
     AND origin_airport IS NULL AND destination_airport IS NULL AND COALESCE(isnan(departure_delay), TRUE) AND COALESCE(isnan(distance), TRUE)
     AND COALESCE(isnan(arrival_delay), TRUE) AND diverted IS NULL AND cancelled IS NULL AND cancellation_reason IS NULL
     AND COALESCE(isnan(air_system_delay), TRUE) AND COALESCE(isnan(security_delay), TRUE) AND COALESCE(isnan(airline_delay), TRUE)
     AND COALESCE(isnan(late_aircraft_delay), TRUE) AND COALESCE(isnan(weather_delay), TRUE) AND departure_hour IS NULL
     AND arrival_hour IS NULL) AS r_empty,
    COALESCE(day_of_week <> isodow(date), FALSE) AS r_weekday,
    COALESCE(departure_hour < 0 OR departure_hour > 24, FALSE)
      OR COALESCE(arrival_hour < 0 OR arrival_hour > 24, FALSE) AS r_hour,
    COALESCE(diverted NOT IN (0, 1), FALSE) OR COALESCE(cancelled NOT IN (0, 1), FALSE) AS r_flag,
    COALESCE(cancellation_reason NOT IN ('A', 'B', 'C', 'D'), FALSE) AS r_reason,
    (cancellation_reason IS NOT NULL AND cancelled IS DISTINCT FROM 1) AS r_reason_nc,
    COALESCE(cancelled = 1 AND arrival_delay IS NOT NULL, FALSE) AS r_cancel_arr,
    (air_system_delay IS NOT NULL AND security_delay IS NOT NULL AND airline_delay IS NOT NULL
     AND late_aircraft_delay IS NOT NULL AND weather_delay IS NOT NULL
     AND (arrival_delay IS NULL OR arrival_delay <> air_system_delay + security_delay + airline_delay
          + late_aircraft_delay + weather_delay)) AS r_cause,
    COALESCE(origin_airport = destination_airport, FALSE) AS r_same
  FROM flights
), r2 AS (
  SELECT *, (NOT r_empty AND (date IS NULL OR airline IS NULL OR flight_number IS NULL OR origin_airport IS NULL)) AS r_key
  FROM r
)
SELECT rule, violations FROM (
  SELECT 'empty_row' AS rule, COUNT(*) FILTER (WHERE r_empty) AS violations FROM r2
  UNION ALL SELECT 'missing_key', COUNT(*) FILTER (WHERE r_key) FROM r2
  UNION ALL SELECT 'weekday_mismatch', COUNT(*) FILTER (WHERE r_weekday) FROM r2
  UNION ALL SELECT 'hour_out_of_range', COUNT(*) FILTER (WHERE r_hour) FROM r2
  UNION ALL SELECT 'bad_flag', COUNT(*) FILTER (WHERE r_flag) FROM r2
  UNION ALL SELECT 'unknown_reason', COUNT(*) FILTER (WHERE r_reason) FROM r2
  UNION ALL SELECT 'reason_without_cancellation', COUNT(*) FILTER (WHERE r_reason_nc) FROM r2
  UNION ALL SELECT 'cancelled_with_arrival', COUNT(*) FILTER (WHERE r_cancel_arr) FROM r2
  UNION ALL SELECT 'cause_sum_mismatch', COUNT(*) FILTER (WHERE r_cause) FROM r2
  UNION ALL SELECT 'same_origin_destination', COUNT(*) FILTER (WHERE r_same) FROM r2
)
