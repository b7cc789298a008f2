-- Every distinct flight record once.
SELECT DISTINCT * FROM flights
