-- Codes listed more than once in the carrier or airport lookup.
SELECT 'airlines' AS lookup, iata_code, COUNT(*) AS occurrences, list_sort(list(airline_name)) AS names
FROM airlines GROUP BY iata_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'airports', iata_code, COUNT(*), list_sort(list(airport_name))
FROM airports GROUP BY iata_code HAVING COUNT(*) > 1
