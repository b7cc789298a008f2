"""Approximate aggregates: mergeable sketches combined map-side, so hot groups cost a fixed-size buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts: 1%, well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the Greenwald-Khanna quantile summaries: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    count_name: str = "count",
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group over non-NULL ``value``: the exact count and approximate quantiles, each an observed value."""
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy).alias("__q")
    grouped = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), q)
    return grouped.select(*keys, count_name, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(value: Column, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of the number of distinct non-NULL values."""
    return F.approx_count_distinct(value, rsd)


def pair_or_null(a: str, b: str) -> Column:
    """A struct of two columns, NULL when either is NULL, for counting distinct pairs."""
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(F.col(a), F.col(b)))
