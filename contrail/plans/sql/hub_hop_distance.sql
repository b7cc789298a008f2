-- Least flown legs from the busiest origin to every airport.
WITH RECURSIVE hub AS (
  SELECT origin_airport AS h FROM flights WHERE origin_airport IS NOT NULL
  GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1
), n AS (
  SELECT origin_airport AS node FROM flights WHERE origin_airport IS NOT NULL
  UNION SELECT destination_airport FROM flights WHERE destination_airport IS NOT NULL
), e AS (
  SELECT DISTINCT origin_airport AS a, destination_airport AS b FROM flights
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND cancelled = 0
), bfs(node, hops) AS (
  SELECT h, 0 FROM hub
  UNION
  SELECT e.b, bfs.hops + 1 FROM bfs JOIN e ON bfs.node = e.a WHERE bfs.hops < (SELECT COUNT(*) FROM n)
), best AS (SELECT node, MIN(hops) AS hops FROM bfs GROUP BY node)
SELECT n.node AS airport, (SELECT h FROM hub) AS hub, CAST(best.hops AS INTEGER) AS hops
FROM n LEFT JOIN best ON n.node = best.node
