"""The route network: airports as nodes, flights as directed links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import count_where
from contrail.operators import graph
from contrail.session import ensure_checkpoint_dir


def route_table(flights: DataFrame) -> DataFrame:
    """Rows and flown rows per pair of airport codes as stored, NULL codes included.

    The only read of the flights: it is checkpointed, and nodes, links and the hub all come from it.
    """
    ensure_checkpoint_dir(flights.sparkSession)
    pairs = flights.groupBy(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"))
    return pairs.agg(F.count(F.lit(1)).alias("flights"), count_where(F.col("cancelled") == 0).alias("flown")).checkpoint()


def airport_nodes(routes: DataFrame) -> DataFrame:
    """Every non-NULL code of either end of a route, as ``node``."""
    ends = routes.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.where(F.col("node").isNotNull()).distinct()


def links(routes: DataFrame) -> DataFrame:
    """Routes between two different known airports."""
    return routes.where(F.col("src") != F.col("dst"))


def airport_components(flights: DataFrame) -> DataFrame:
    """Connected parts of the undirected route network, named by their smallest code."""
    routes = route_table(flights)
    comps = graph.connected_components(airport_nodes(routes), links(routes))
    return comps.select(F.col("node").alias("airport"), "component", "component_size")


def busiest_hub(routes: DataFrame) -> str | None:
    """The origin code with most rows (ties: the smaller code)."""
    top = (
        routes.where(F.col("src").isNotNull())
        .groupBy("src")
        .agg(F.sum("flights").alias("n"))
        .orderBy(F.col("n").desc(), F.col("src").asc())
        .first()
    )
    return None if top is None else top["src"]


def hub_hop_distance(flights: DataFrame) -> DataFrame:
    """Least number of flown legs from the busiest hub to every airport; NULL when unreachable."""
    routes = route_table(flights)
    hub = busiest_hub(routes)
    flown = routes.where((F.col("flown") > 0) & F.col("src").isNotNull() & F.col("dst").isNotNull())
    hops = graph.hop_distances(airport_nodes(routes), flown, hub)
    return hops.select(F.col("node").alias("airport"), F.lit(hub).alias("hub"), "hops")


def airport_pagerank(flights: DataFrame) -> DataFrame:
    """Traffic-weighted PageRank of airports in the directed route network."""
    routes = route_table(flights)
    weighted = links(routes).select("src", "dst", F.col("flights").cast("double").alias("weight"))
    ranks = graph.pagerank(airport_nodes(routes), weighted)
    return ranks.select(F.col("node").alias("airport"), "rank")


def two_leg_reach(flights: DataFrame) -> DataFrame:
    """Per origin: airports reachable nonstop, and with at most one connection."""
    reach = graph.two_hop_reach(links(route_table(flights)))
    return reach.select(
        F.col("src").alias("origin_airport"),
        F.col("direct").alias("direct_destinations"),
        F.col("within_two").alias("within_two_legs"),
    )
