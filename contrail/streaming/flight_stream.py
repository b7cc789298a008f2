"""Structured Streaming jobs over arriving flight records.

The source is a folder where flight Parquet files land (a glob picks the
flight files among others).  Every job keeps its progress and state in a
checkpoint folder, so a stopped job resumes where it committed: input files
already processed are not read again, and state (running totals, rows seen,
open windows) is restored rather than rebuilt.  Sinks are written either by
Spark's file sink, which commits each batch exactly once, or by
``foreachBatch`` code that makes every batch idempotent by its batch id.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import count_where, delay_midpoint, utc_date
from contrail.plans import serving
from contrail.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from contrail.sources.storage import is_committed, list_dirs

# How far event time may run ahead of a record before the record counts as late.
ARRIVAL_WATERMARK = "2 hours"
DAILY_WATERMARK = "3 days"


def flight_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Flight records as a stream of the Parquet files landing in ``folder`` whose names match ``glob``."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


# ---------------------------------------------------------------- running carrier totals


def airline_delay_totals(stream: DataFrame) -> DataFrame:
    """Running per-carrier counts and delay sums; the state is one small row per carrier."""
    both = F.col("departure_delay").isNotNull() & F.col("arrival_delay").isNotNull()
    return stream.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"),
        count_where(both).alias("measured_flights"),
        F.sum(F.when(both, delay_midpoint())).alias("__delay_sum"),
    )


def publish_airline_delay_totals(stream: DataFrame, checkpoint: str, table: str) -> None:
    """After each batch, replace the published totals table with the updated totals."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "airline",
            "flights",
            "measured_flights",
            F.try_divide(F.col("__delay_sum"), F.col("measured_flights").cast("double")).alias("avg_delay"),
        )
        out.write.mode("overwrite").parquet(table)

    _run(
        airline_delay_totals(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )


# ---------------------------------------------------------------- exact repeats


def distinct_records(stream: DataFrame) -> DataFrame:
    """The stream without exact repeats, each distinct row once, in whatever order the files arrive.

    Every row seen stays in the state, which is spread over the shuffle
    partitions and grows with the distinct rows.  A watermark would bound it but
    drop rows that arrive behind it for the first time.
    """
    return stream.dropDuplicates(FLIGHT_COLUMNS)


def write_distinct_records(stream: DataFrame, checkpoint: str, table: str) -> None:
    """Append the distinct rows to a Parquet table with exactly-once file commits."""
    _run(
        distinct_records(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )


# ---------------------------------------------------------------- arrival windows


def arrival_windows(stream: DataFrame, watermark: str = ARRIVAL_WATERMARK) -> DataFrame:
    """Per UTC hour of arrival: rows, cancelled rows, records more than 2 days late and distinct flight dates."""
    late = F.datediff(utc_date("ingested_at"), F.col("date")) > 2
    return (
        stream.withWatermark("ingested_at", watermark)
        .groupBy(F.window("ingested_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_where(F.col("cancelled") == 1).alias("cancelled"),
            count_where(F.col("date").isNotNull() & late).alias("late_rows"),
            F.collect_set("date").alias("__dates"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            "rows",
            "cancelled",
            "late_rows",
            F.size("__dates").cast("long").alias("flight_dates"),
        )
    )


def write_arrival_windows(stream: DataFrame, checkpoint: str, table: str) -> None:
    """Publish the window counts after each batch; a window is final once the watermark passes its end."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(arrival_windows(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish))


# ---------------------------------------------------------------- daily delays with a watermark


def daily_airport_delays(stream: DataFrame, watermark: str = DAILY_WATERMARK) -> DataFrame:
    """Per origin airport and flight day: flights and mean delays, closed once the watermark passes the day.

    Event time is the flight date.  Records for a day that arrive after the
    watermark has passed it are dropped instead of reopening a closed day.
    """
    event = F.timestamp_seconds(F.unix_date("date").cast("long") * F.lit(86_400))  # UTC midnight of the flight day
    return (
        stream.where(F.col("date").isNotNull() & F.col("origin_airport").isNotNull())
        .withColumn("__event", event)
        .withWatermark("__event", watermark)
        .groupBy(F.window("__event", "1 day").alias("w"), "origin_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("departure_delay").alias("avg_departure_delay"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
            count_where(F.col("cancelled") == 1).alias("cancelled"),
        )
        .select(F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / F.lit(86_400)).cast("int")).alias("date"),
                "origin_airport", "flights", "cancelled",
                "avg_departure_delay", "avg_arrival_delay")
    )


def write_daily_airport_delays(stream: DataFrame, checkpoint: str, table: str) -> None:
    """Append each closed day to a Parquet table, exactly once."""
    _run(
        daily_airport_delays(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )


# ---------------------------------------------------------------- serving upserts


def upsert_serving_from_stream(stream: DataFrame, checkpoint: str, store: str) -> None:
    """Merge every batch into the serving store as its next version.

    The latest version of each flight received so far is kept beside the
    checkpoint, so the result does not depend on how the stream is cut into batches.
    A version's name holds the stream and the batch that wrote it: a batch replayed after
    a stop is applied once, and versions that other loads write do not hide a batch.
    Existing ids never change, and added flights get ids above the largest one.
    """
    spark = stream.sparkSession
    received = f"{checkpoint.rstrip('/')}-received"
    name = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]

    def written(kind: str, before: int) -> str | None:
        """The newest finished table of ``kind`` from a batch before ``before``."""
        found = [d for d in list_dirs(spark, received) if d.startswith(kind) and is_committed(spark, f"{received}/{d}")]
        found = [d for d in found if int(d.split("-")[1]) < before]
        return f"{received}/{found[-1]}" if found else None

    def write(table: DataFrame, kind: str, batch_id: int) -> str:
        path = f"{received}/{kind}-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        table.write.parquet(path)
        return path

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"{name}-{batch_id}"
        if serving.has_version(spark, store, tag):
            return
        current = serving.read_serving(spark, store)
        # The table before the first batch is remembered by its manifest.
        start = written("start", batch_id + 1) or write(
            spark.read.schema(serving.MANIFEST_SCHEMA).parquet(serving.current_version(spark, store)), "start", batch_id
        )
        earlier = written("flights", batch_id)
        known = batch.select(*FLIGHT_COLUMNS)
        if earlier:
            known = known.unionByName(spark.read.schema(FLIGHT_SCHEMA).parquet(earlier))
        latest = spark.read.schema(FLIGHT_SCHEMA).parquet(
            write(serving.current_flights(known).select(*FLIGHT_COLUMNS), "flights", batch_id)
        )
        changed = batch if earlier else None  # the first batch brings every flight received
        merged = serving.upsert_received(latest, changed, current, serving.read_version(spark, start))
        serving.replace_serving(spark, store, merged, tag)

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply))
