"""Report on landed flight files: stage them once, load a serving table from them and read it back."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.row_ids import assign_row_ids
from contrail.plans import reports, serving
from contrail.sources import staging


def _items(name: str, report: DataFrame, item: Column, flights: str, value: Column) -> DataFrame:
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.col(flights).alias("flights"), value.cast("double").alias("value"))


def report_landed_files(spark: SparkSession, files: DataFrame, work_dir: str) -> DataFrame:
    """Every figure comes from the staged rows of ``files``: report, item, flights and value.

    The reports are the number of rows, the mean delay of each carrier, the percentage of cancelled flights of each origin, the mean
    departure delay of each time of day and the flying hours of each carrier.  The last one reads the new serving
    table, which holds every row that fits its limits.  Records of the wrong width stay in the stage as rejects.
    Each run keeps its result in a ``reports`` folder of its own in ``work_dir``.
    """
    stage, store = f"{work_dir}/flight_stage", f"{work_dir}/serving"
    staging.ingest_batch(spark, files, stage)
    rows = staging.staged_rows(spark, stage)
    if serving.current_version(spark, store) is None:
        serving.replace_serving(spark, store, assign_row_ids(serving.loadable_rows(rows), 0))
    loaded = serving.read_serving(spark, store)

    none = F.lit(None).cast("string")
    found = [
        _items("row_count", rows.agg(F.count("*").alias("flights")), none, "flights", none),
        _items("airline_delay", reports.airline_avg_delay(rows), F.col("airline"), "flight_count", F.col("avg_delay")),
        _items(
            "cancellation",
            reports.airport_cancellation_rate(rows),
            F.col("origin_airport"),
            "total_flights",
            F.col("cancellation_percentage"),
        ),
        _items(
            "time_of_day", reports.delays_by_time_of_day(rows), F.col("time_of_day"), "flight_count", F.col("avg_departure_delay")
        ),
        _items(
            "flight_time", reports.airline_flight_time(loaded), F.col("airline"), "total_flights", F.col("total_flight_time_hours")
        ),
    ]
    path = f"{work_dir}/reports-{uuid.uuid4().hex[:12]}"
    reduce(DataFrame.unionByName, found).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)
