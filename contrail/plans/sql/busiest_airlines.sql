-- Five carriers with most serving rows and their mean departure delay to 2 places.
SELECT airline, COUNT(*) AS count, ROUND(AVG(departure_delay), 2) AS avg_delay
FROM loaded_flights GROUP BY airline
ORDER BY count DESC, airline ASC NULLS LAST
LIMIT 5
