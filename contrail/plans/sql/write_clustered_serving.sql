-- The clustered copy holds exactly the serving table's rows.
SELECT * FROM loaded_flights
