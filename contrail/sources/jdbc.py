"""Relational databases over JDBC: append a frame by column name, read a table in parallel ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "append",
    batch_size: int = 10_000,
    writers: int | None = None,
) -> None:
    """Write ``df`` into ``table``; columns are matched by name, so a database-filled id may be left out.

    ``writers`` bounds the number of concurrent connections by coalescing the
    frame first; ``mode="overwrite"`` with ``truncate`` keeps the table's
    definition for repeatable loads.
    """
    out = df.coalesce(writers) if writers else df
    opts = {**properties, "batchsize": str(batch_size)}
    if mode == "overwrite":
        opts["truncate"] = "true"
    out.write.jdbc(url, table, mode=mode, properties=opts)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` and bounds, ``partitions`` connections read ranges in parallel."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=partitions,
        properties=dict(properties),
    )
