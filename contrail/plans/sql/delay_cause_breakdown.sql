-- Each carrier's delay minutes split over the five causes.
WITH w AS (
  SELECT airline,
         COALESCE(SUM(air_system_delay), 0) AS m1, COUNT(*) FILTER (WHERE air_system_delay > 0) AS n1,
         COALESCE(SUM(security_delay), 0) AS m2, COUNT(*) FILTER (WHERE security_delay > 0) AS n2,
         COALESCE(SUM(airline_delay), 0) AS m3, COUNT(*) FILTER (WHERE airline_delay > 0) AS n3,
         COALESCE(SUM(late_aircraft_delay), 0) AS m4, COUNT(*) FILTER (WHERE late_aircraft_delay > 0) AS n4,
         COALESCE(SUM(weather_delay), 0) AS m5, COUNT(*) FILTER (WHERE weather_delay > 0) AS n5
  FROM flights GROUP BY airline
), t AS (SELECT *, m1 + m2 + m3 + m4 + m5 AS total FROM w)
SELECT airline, cause, minutes::DOUBLE AS minutes, n AS flights_with_cause,
       CASE WHEN total = 0 THEN NULL ELSE minutes / total * 100 END AS share_pct
FROM (
  SELECT airline, 'air_system' AS cause, m1 AS minutes, n1 AS n, total FROM t
  UNION ALL SELECT airline, 'security', m2, n2, total FROM t
  UNION ALL SELECT airline, 'airline', m3, n3, total FROM t
  UNION ALL SELECT airline, 'late_aircraft', m4, n4, total FROM t
  UNION ALL SELECT airline, 'weather', m5, n5, total FROM t
)
