"""Record versions: reduce repeated and superseded deliveries to the current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], count_name: str = "versions") -> DataFrame:
    """One row per non-NULL ``key``: the greatest row under ``order`` then the other columns, plus a row count.

    Rows are dealt by key before they are reduced.  Most keys have one or two rows, so a task
    that reduced its own input first would sort all of it, however many rows a compressed
    file holds, and save little.  The maximum over a struct keeps one row per key at hand, even for a key
    delivered millions of times.  Struct comparison orders field by field with NULL lowest, so a
    later ``ingested_at`` wins and exact repeats collapse.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    fields = list(order) + rest
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    best = (
        df.where(cond)
        .repartition(*key)
        .groupBy(*key)
        .agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("__best"), F.count(F.lit(1)).alias(count_name))
    )
    return best.select(*[F.col(k) for k in key], *[F.col(f"__best.{c}").alias(c) for c in fields], count_name)
