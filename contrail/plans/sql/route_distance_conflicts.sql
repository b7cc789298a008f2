-- Routes reported with more than one distance.
SELECT origin_airport, destination_airport, COUNT(DISTINCT distance) AS distinct_distances,
       MIN(distance) AS min_distance, MAX(distance) AS max_distance, COUNT(*) AS flights
FROM flights
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND distance IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT distance) > 1
