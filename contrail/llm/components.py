"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns a, b) the smallest node of its component: node, root.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones too.  Components end as
    stars around their smallest node.  Both steps are a minimum per node and a join, which
    Spark combines before the shuffle and splits where a node has very many links.
    Each round is checkpointed, so a lost executor costs one round at most.  Nodes
    without links and links with a null end do not appear.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where(
        "a is not null and b is not null and low < high"
    )
    edges, before = edges.distinct().checkpoint(), None
    while (state := summary(edges)) != before:
        before = state
        both = edges.selectExpr("low as node", "high as other").union(edges.selectExpr("high as node", "low as other"))
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).selectExpr("node", "least(node, least) as low")
        handed = both.where("other > node").join(smallest, "node").selectExpr("low", "other as high").distinct()
        lowest = handed.groupBy("high").agg(F.min("low").alias("lowest"))
        moved = handed.join(lowest, "high").where("low > lowest").selectExpr("lowest as low", "low as high")
        edges = moved.union(lowest.selectExpr("lowest as low", "high")).distinct().checkpoint()
    roots = edges.selectExpr("high as node", "low as root")
    return roots.union(edges.selectExpr("low as node", "low as root").distinct())


def summary(edges: DataFrame) -> tuple:
    """A digest of a set of edges that does not depend on their order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high")), F.bit_xor(F.xxhash64("high", "low"))).first())
