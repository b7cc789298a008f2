"""Random sampling of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bernoulli_sample(table: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With one fraction for every stratum this is a stratified sample: each
    stratum keeps about ``fraction`` of its rows, repeats decided
    independently.  ``table`` is a Parquet table as read: the choice hashes the
    seed with each row's file and place in it, so the same seed over the same
    files gives the same sample, however Spark splits them into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return table.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))
