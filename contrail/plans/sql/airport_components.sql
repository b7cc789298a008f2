-- Connected parts of the undirected route network, named by their smallest code.
WITH RECURSIVE n AS (
  SELECT origin_airport AS node FROM flights WHERE origin_airport IS NOT NULL
  UNION SELECT destination_airport FROM flights WHERE destination_airport IS NOT NULL
), e AS (
  SELECT DISTINCT origin_airport AS a, destination_airport AS b FROM flights
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND origin_airport <> destination_airport
  UNION SELECT destination_airport, origin_airport FROM flights
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND origin_airport <> destination_airport
), r(node, reach) AS (
  SELECT node, node FROM n
  UNION
  SELECT r.node, e.b FROM r JOIN e ON r.reach = e.a
), c AS (SELECT node, MIN(reach) AS component FROM r GROUP BY node)
SELECT node AS airport, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM c
