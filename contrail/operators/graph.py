"""Graph algorithms over edge DataFrames, run as iterated joins and aggregates.

Edges are de-duplicated first, so the iterations work on the route network
(distinct airport pairs), not on flight rows.  Each iteration's result is
checkpointed to the session's checkpoint folder, which keeps query plans
small and lets a lost executor recompute from the last iteration instead of
from the start.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir

WORD_BITS = 64


def _stable(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component (smallest node id reachable ignoring direction) and component_size.

    Minimum-label propagation: every node repeatedly takes the smallest label
    among itself and its neighbours until no label changes; the number of
    rounds is the graph's diameter.
    """
    und = (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    und = _stable(und)
    labels = _stable(nodes.select(F.col("node"), F.col("node").alias("label")).distinct())
    while True:
        offered = und.join(labels, und["a"] == labels["node"]).groupBy(F.col("b").alias("node")).agg(
            F.min("label").alias("offer")
        )
        new = (
            labels.join(offered, "node", "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"))
        )
        new = _stable(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = new
        if changed.limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "component_size")


def hop_distances(nodes: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """node and hops: least number of directed edges from ``source``; NULL when unreachable.

    Breadth-first search: each round joins the newest frontier with the edges
    and keeps the destinations not yet reached.
    """
    links = _stable(edges.select("src", "dst").distinct())
    reached = _stable(nodes.where(F.col("node") == F.lit(source)).select("node", F.lit(0).alias("hops")).distinct())
    frontier = reached
    level = 0
    while True:
        level += 1
        nxt = (
            frontier.join(links, frontier["node"] == links["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .select("node", F.lit(level).alias("hops"))
        )
        nxt = _stable(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = _stable(reached.unionByName(nxt))
        frontier = nxt
    return nodes.select("node").distinct().join(reached, "node", "left").select("node", F.col("hops").cast("int"))


def pagerank(
    nodes: DataFrame,
    weighted_edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    check_every: int = 10,
) -> DataFrame:
    """node and rank: weighted PageRank with dangling mass spread evenly, ranks summing to 1.

    Power iteration.  Each round joins the ranks with the out-normalized edges
    and sums per destination.  Mass that nodes without out-links would spread
    evenly only scales all ranks alike, so the rounds leave it out and the ranks
    are divided by their sum at the end; no round needs a total over all nodes.
    Every ``check_every`` rounds the ranks are checkpointed and the largest
    change of the last round is measured; the loop stops when it falls below
    ``tolerance`` of the sum, which damping below one guarantees.
    """
    node_ids = _stable(nodes.select("node").distinct())
    n = node_ids.count()
    if n == 0:
        return node_ids.withColumn("rank", F.lit(None).cast("double"))
    out = weighted_edges.groupBy("src").agg(F.sum("weight").alias("__out"))
    norm = _stable(
        weighted_edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("__out")).alias("share"))
    )
    ranks = _stable(node_ids.select("node", F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("__prev")))
    for i in count(1):
        # One read of the previous ranks per round: each node sends its rank along its out-edges and,
        # to itself, its previous rank, so the plan grows linearly with the rounds.
        sent = ranks.join(norm, ranks["node"] == norm["src"], "left").select(
            F.inline(
                F.array(
                    F.struct(F.col("dst").alias("to"), (F.col("rank") * F.col("share")).alias("inc"),
                             F.lit(None).cast("double").alias("prev")),
                    F.struct(F.col("node").alias("to"), F.lit(0.0).alias("inc"), F.col("rank").alias("prev")),
                )
            )
        )
        summed = sent.where(F.col("to").isNotNull()).groupBy(F.col("to").alias("node")).agg(
            F.sum("inc").alias("__in"), F.max("prev").alias("__prev")
        )
        ranks = summed.select("node", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("__in")).alias("rank"), "__prev")
        if i % check_every == 0:
            ranks = _stable(ranks)
            change = F.max(F.abs(F.col("rank") - F.col("__prev"))).alias("change")
            last = ranks.agg(change, F.sum("rank").alias("total")).first()
            if last["change"] < tolerance * last["total"]:
                return ranks.select("node", (F.col("rank") / F.lit(last["total"])).alias("rank"))


def _bit(idx: str):
    """The 64-bit word with only bit ``idx mod 64`` set."""
    return F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(pmod({idx}, {WORD_BITS}) AS INT))")


def dense_index(nodes: DataFrame) -> DataFrame:
    """node and idx 0..N-1 in node order; a window over the distinct nodes only."""
    distinct = nodes.select("node").distinct()
    return distinct.select("node", (F.row_number().over(Window.orderBy("node")) - 1).alias("idx"))


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """src, direct (distinct one-edge targets) and within_two (distinct targets by one or two edges, src excluded).

    Targets are gathered as bitsets of 64-bit words: each node's
    out-neighbourhood is a few words, and a source's two-edge reach is the
    bitwise OR of its neighbours' words.  Every edge contributes at most
    N / 64 rows, so no pair of a hub's in- and out-edges is ever formed.
    """
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    index = _stable(dense_index(links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))))
    by_dst = links.join(index, links["dst"] == index["node"]).select(
        "src", "dst", F.floor(F.col("idx") / WORD_BITS).alias("word"), _bit("idx").alias("bits")
    )
    by_dst = _stable(by_dst)
    out_words = by_dst.groupBy(F.col("src").alias("mid"), "word").agg(F.bit_or("bits").alias("bits"))
    second = by_dst.select(F.col("src"), F.col("dst").alias("mid")).join(out_words, "mid").select("src", "word", "bits")
    first = by_dst.select("src", "word", "bits")
    reach = first.unionByName(second).groupBy("src", "word").agg(F.bit_or("bits").alias("bits"))
    own = index.select(
        F.col("node").alias("src"),
        F.floor(F.col("idx") / WORD_BITS).alias("__own_word"),
        _bit("idx").alias("__own_bit"),
    )
    masked = reach.join(own, "src", "left").select(
        "src",
        F.when(F.col("word") == F.col("__own_word"), F.col("bits").bitwiseAND(F.bitwise_not(F.col("__own_bit")))).otherwise(F.col("bits")).alias("bits"),
    )
    within = masked.groupBy("src").agg(F.sum(F.bit_count("bits")).cast("long").alias("within_two"))
    direct = links.groupBy("src").agg(F.count(F.lit(1)).alias("direct"))
    return direct.join(within, "src")
