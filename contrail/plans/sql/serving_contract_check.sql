-- Rows that would break the serving table's length limits and id rules.
SELECT 'airline' AS rule, 10 AS max_length, COUNT(*) FILTER (WHERE length(airline) > 10) AS violations FROM flights
UNION ALL SELECT 'origin_airport', 10, COUNT(*) FILTER (WHERE length(origin_airport) > 10) FROM flights
UNION ALL SELECT 'destination_airport', 10, COUNT(*) FILTER (WHERE length(destination_airport) > 10) FROM flights
UNION ALL SELECT 'tail_number', 20, COUNT(*) FILTER (WHERE length(tail_number) > 20) FROM flights
UNION ALL SELECT 'cancellation_reason', 1, COUNT(*) FILTER (WHERE length(cancellation_reason) > 1) FROM flights
UNION ALL SELECT 'id_null', NULL, COUNT(*) FILTER (WHERE id IS NULL) FROM loaded_flights
UNION ALL SELECT 'id_repeated', NULL, COUNT(id) - COUNT(DISTINCT id) FROM loaded_flights
