"""Carriers' monthly figures, refreshed from newly arrived flight records only.

A store folder keeps, per run, the flights that its records brought up to date and the figures after it.
A run reads the records that arrived since the last one and, of the flights kept, only the
months that these records touch.  It publishes a version: a small manifest that names its figures, all folders of kept
flights, and the arrival time up to which records are taken up.  A run that stops before its manifest is complete
leaves nothing that counts, so the next one takes up the same records again, and none twice.
"""

from __future__ import annotations

import datetime
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import count_where, flight_month
from contrail.operators.versions import latest_per_key
from contrail.plans.clean_mart import ON_TIME_MINUTES
from contrail.plans.serving import current_flights, current_version, next_version
from contrail.schemas import FLIGHT_KEY
from contrail.sources.storage import is_committed, list_dirs

FIGURES = ["flights", "cancelled", "arrivals", "on_time"]
KEPT = [*FLIGHT_KEY, "ingested_at", "cancelled", "arrival_delay", "flight_month"]
KEPT_SCHEMA = (
    "date date, airline string, flight_number int, origin_airport string, "
    "ingested_at timestamp, cancelled int, arrival_delay double, flight_month date"
)
MANIFEST_SCHEMA = "figures string, kept array<string>, taken_before long"


class FiguresVersion(NamedTuple):
    """One published state of the figures; ``taken_before`` is in microseconds since 1970."""

    figures: str
    kept: list[str]
    taken_before: int


def monthly_figures(current: DataFrame) -> DataFrame:
    """Flights, cancellations, arrivals and on-time arrivals per carrier and month, from one row per flight."""
    return current.groupBy("airline", "flight_month").agg(
        F.count("*").alias("flights"),
        count_where(F.col("cancelled") == 1).alias("cancelled"),
        F.count("arrival_delay").alias("arrivals"),
        count_where(F.col("arrival_delay") < ON_TIME_MINUTES).alias("on_time"),
    )


def _published(spark: SparkSession, version: str) -> FiguresVersion:
    return FiguresVersion(*spark.read.schema(MANIFEST_SCHEMA).parquet(version).first())


def refresh_figures(spark: SparkSession, store: str, flights: DataFrame, before: datetime.datetime | None = None) -> None:
    """Take up the records that arrived since the last run, up to ``before`` if given, and publish the new figures.

    Records without an arrival time are taken up by every run without a bound.  They rank below all others and do
    no harm when they are read again.  If nothing has arrived, nothing is published.
    """
    latest = current_version(spark, store)
    last = _published(spark, latest) if latest else None
    since = F.lit(True) if last is None else F.col("ingested_at") >= F.timestamp_micros(F.lit(last.taken_before))
    if before is not None:
        new = flights.where(since & (F.col("ingested_at") < F.lit(before)))
    else:
        new = flights.where(since | F.col("ingested_at").isNull())
    newest = new.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    brought = current_flights(new).withColumn("flight_month", flight_month()).select(*KEPT)
    if last and newest is None and brought.subtract(_kept_flights(spark, last.kept)).isEmpty():
        return

    run = f"{store}/run-{uuid.uuid4().hex[:12]}"
    brought.repartition("flight_month", F.pmod(F.xxhash64(*FLIGHT_KEY), F.lit(16))).write.partitionBy("flight_month").parquet(f"{run}/kept")
    kept = [*(last.kept if last else []), f"{run}/kept"]
    months = [r.flight_month for r in _kept_flights(spark, kept[-1:]).select("flight_month").distinct().collect()]
    touched = _kept_flights(spark, kept).where(F.col("flight_month").isin(months))
    figures = monthly_figures(latest_per_key(touched, FLIGHT_KEY, ["ingested_at"]))
    if last:
        others = spark.read.parquet(last.figures).where(~F.col("flight_month").isin(months))
        figures = figures.unionByName(others)
    figures.write.parquet(f"{run}/figures")
    taken_before = max(newest + 1 if newest is not None else 0, last.taken_before if last else 0)
    manifest = spark.createDataFrame([(f"{run}/figures", kept, taken_before)], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.parquet(next_version(spark, store))


def _kept_flights(spark: SparkSession, folders: list[str]) -> DataFrame:
    parts = [spark.read.schema(KEPT_SCHEMA).parquet(f).select(*KEPT) for f in folders]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table


def compare_with_previous(spark: SparkSession, store: str) -> DataFrame:
    """The newest figures beside those of the version before, and whether each row is new, restated or unchanged."""
    committed = [v for v in list_dirs(spark, store) if v.startswith("v") and is_committed(spark, f"{store}/{v}")]
    now = spark.read.parquet(_published(spark, f"{store}/{committed[-1]}").figures)
    if len(committed) > 1:
        earlier = spark.read.parquet(_published(spark, f"{store}/{committed[-2]}").figures)
    else:
        earlier = now.limit(0)
    earlier = earlier.select("airline", "flight_month", *[F.col(c).alias(f"previous_{c}") for c in FIGURES])
    differs = F.lit(False)
    for c in FIGURES:
        differs = differs | (F.col(c) != F.col(f"previous_{c}"))
    status = F.when(F.col("previous_flights").isNull(), "new").when(differs, "restated").otherwise("unchanged")
    return (
        now.join(earlier, ["airline", "flight_month"], "left")
        .withColumn("status", status)
        .select("airline", "flight_month", *FIGURES, *[f"previous_{c}" for c in FIGURES], "status")
    )
