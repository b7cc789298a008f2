"""The serving table: bounded loads, idempotent loads of new flights, merges and a clustered copy.

The serving table lives in a store folder.  Rows lie in data folders that never change once
written.  A version (``v000000000000``, ``v000000000001`` ...) is a small manifest that names the data folders
of the whole table.  An append writes its own rows and a manifest with one more folder; a merge
writes the merged table and a manifest that names it alone.  A reload of one month writes that month, and the
manifest tells which months of the earlier folders no longer count.  A version counts only once Spark's
``_SUCCESS`` marker is present, so readers see all of a load or nothing, and two loads that
started from the same version cannot both commit.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.quality import length_violations
from contrail.operators.row_ids import assign_row_ids
from contrail.operators.versions import latest_per_key
from contrail.plans.enrichment import conform_to_serving, within_serving_limits
from contrail.session import ensure_checkpoint_dir
from contrail.schemas import FACT_COLUMNS, FLIGHT_COLUMNS, FLIGHT_KEY, SERVING_COLUMNS, SERVING_LIMITS, SERVING_SCHEMA
from contrail.sources.storage import is_committed, list_dirs

EXTRACT_ROWS = 10_000

#: A version's data folders, each with the first days of the months that later folders replace.
MANIFEST_SCHEMA = "folder string, replaced array<date>"

#: The columns, besides the day part, whose filters the clustered copy serves.
CLUSTERED_COLUMNS = ["date", "airline", "origin_airport", "destination_airport"]
#: Each is dealt into 2 to the power of this many buckets.
BUCKET_BITS = 5
SLICE_ROWS = 1_000_000
LEAST_SLICES = 64


# ---------------------------------------------------------------- store


def current_version(spark: SparkSession, store: str) -> str | None:
    """Path of the newest committed version of the store, or None for an empty store."""
    versions = [v for v in list_dirs(spark, store) if v.startswith("v") and is_committed(spark, f"{store}/{v}")]
    return f"{store}/{versions[-1]}" if versions else None


def next_version(spark: SparkSession, store: str, tag: str = "") -> str:
    """Path for the version after the newest one present, committed or not; ``tag`` says which load wrote it."""
    versions = [v for v in list_dirs(spark, store) if v.startswith("v") and v[1:13].isdigit()]
    number = int(versions[-1][1:13]) + 1 if versions else 0
    return f"{store}/v{number:012d}" + (f"-{tag}" if tag else "")


def has_version(spark: SparkSession, store: str, tag: str) -> bool:
    """Whether the load ``tag`` has committed a version."""
    return any(v.endswith(f"-{tag}") and is_committed(spark, f"{store}/{v}") for v in list_dirs(spark, store))


def data_folders(spark: SparkSession, version: str) -> list[str]:
    """The data folders that a version is made of."""
    return [r.folder for r in spark.read.schema(MANIFEST_SCHEMA).parquet(version).collect()]


def replaced_months(spark: SparkSession, version: str) -> dict[str, list[datetime.date]]:
    """The months, by their first days, that no longer count in a data folder; folders that count whole are left out."""
    return {r.folder: r.replaced for r in spark.read.schema(MANIFEST_SCHEMA).parquet(version).collect() if r.replaced}


def in_month(month: datetime.date) -> Column:
    """True for dates of the month that starts on ``month``, false for others and for NULL; prunes Parquet row groups."""
    following = (month.replace(day=1) + datetime.timedelta(days=32)).replace(day=1)
    return F.coalesce((F.col("date") >= F.lit(month.replace(day=1))) & (F.col("date") < F.lit(following)), F.lit(False))


def read_version(spark: SparkSession, version: str) -> DataFrame:
    """The serving table as a version holds it."""
    reader = spark.read.schema(SERVING_SCHEMA)
    replaced = replaced_months(spark, version)
    whole = [f for f in data_folders(spark, version) if f not in replaced]
    table = reader.parquet(*whole) if whole else spark.createDataFrame([], SERVING_SCHEMA)
    by_months: dict[tuple, list[str]] = {}
    for folder, months in replaced.items():
        by_months.setdefault(tuple(sorted(months)), []).append(folder)
    for months, folders in by_months.items():
        rows = reader.parquet(*folders)
        for month in months:
            rows = rows.where(~in_month(month))
        table = table.unionByName(rows)
    return table.select(*SERVING_COLUMNS)


def read_serving(spark: SparkSession, store: str) -> DataFrame:
    """The current serving table of the store."""
    version = current_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"serving store {store} has no committed version")
    return read_version(spark, version)


def publish(
    spark: SparkSession,
    store: str,
    folders: Sequence[str],
    tag: str = "",
    replaced: Mapping[str, Sequence[datetime.date]] | None = None,
) -> str:
    """Commit a new version made of these data folders; fails if another load has taken its number."""
    version = next_version(spark, store, tag)
    entries = [(f, list((replaced or {}).get(f, []))) for f in folders]
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.parquet(version)
    return version


def _write_data(store: str, rows: DataFrame) -> str:
    folder = f"{store}/data-{uuid.uuid4().hex[:12]}"
    rows.select(*SERVING_COLUMNS).write.parquet(folder)
    return folder


def replace_serving(spark: SparkSession, store: str, table: DataFrame, tag: str = "") -> str:
    """Commit ``table`` as the whole serving table."""
    return publish(spark, store, [_write_data(store, table)], tag)


def open_serving_store(spark: SparkSession, store: str, initial: DataFrame | str) -> DataFrame:
    """Read the store; an empty one starts from ``initial``.

    That is the path of an exported serving table, which is used where it lies and not copied, or a DataFrame.
    """
    if current_version(spark, store) is None:
        publish(spark, store, [initial if isinstance(initial, str) else _write_data(store, initial)])
    return read_serving(spark, store)


def append_to_serving(spark: SparkSession, store: str, rows: DataFrame) -> None:
    """Append rows; nothing is written if a row breaks a length limit, and no existing row is copied."""
    bad = length_violations(rows, SERVING_LIMITS).where(F.col("violations") > 0).limit(1).collect()
    if bad:
        raise ValueError(f"refusing to load: {bad[0]['rule']} longer than {bad[0]['max_length']} characters")
    version = current_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"serving store {store} has no committed version")
    folders = [*data_folders(spark, version), _write_data(store, rows)]
    publish(spark, store, folders, replaced=replaced_months(spark, version))


def max_id(serving: DataFrame) -> int:
    """Largest id of the serving table, 0 when it is empty."""
    return int(serving.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


# ---------------------------------------------------------------- sources


def current_flights(flights: DataFrame) -> DataFrame:
    """One current row per flight key, the latest delivery winning, with the number of stored versions."""
    cur = latest_per_key(flights, FLIGHT_KEY, ["ingested_at"], count_name="versions")
    return cur.select(*FLIGHT_COLUMNS, "versions")


def loadable_current_flights(flights: DataFrame) -> DataFrame:
    """Current flight versions that fit the serving table's length limits."""
    return current_flights(flights).where(within_serving_limits())


def _same_flight(left: DataFrame, right: DataFrame, prefix: str) -> F.Column:
    cond = F.lit(True)
    for k in FLIGHT_KEY:
        cond = cond & (left[k] == right[f"{prefix}{k}"])
    return cond


# ---------------------------------------------------------------- loads


def loadable_rows(flights: DataFrame) -> DataFrame:
    """Conformed rows that hold any fact and fit the limits, without ids."""
    return conform_to_serving(flights.where(F.greatest(*[F.col(c).isNotNull() for c in FACT_COLUMNS]) & within_serving_limits()))


def serving_extract(flights: DataFrame, n: int = EXTRACT_ROWS) -> DataFrame:
    """``n`` loadable rows."""
    return loadable_rows(flights).limit(n)


def rows_to_load(flights: DataFrame, serving: DataFrame, n: int = EXTRACT_ROWS) -> DataFrame:
    """The bounded extract with ids following the serving table's largest id."""
    return assign_row_ids(serving_extract(flights, n), max_id(serving))


def new_flights(flights: DataFrame, serving: DataFrame) -> DataFrame:
    """Conformed current flights whose key the serving table does not hold, with fresh gapless ids."""
    source = conform_to_serving(loadable_current_flights(flights))
    held = serving.select(*[F.col(k).alias(f"__t_{k}") for k in FLIGHT_KEY])
    missing = source.join(held, _same_flight(source, held, "__t_"), "left_anti")
    return assign_row_ids(missing, max_id(serving))


def merge_into_serving(flights: DataFrame, serving: DataFrame) -> DataFrame:
    """The serving table after upserting the current version of every flight.

    Target rows whose key matches a source flight keep their id and take its
    conformed fact columns; other target rows are unchanged; source flights
    with no target row are added with fresh ids above the previous maximum.
    """
    return merge_current(loadable_current_flights(flights), serving)


def merge_current(current: DataFrame, serving: DataFrame) -> DataFrame:
    """The serving table after upserting flights that have one row each and fit the length limits."""
    ensure_checkpoint_dir(current.sparkSession)
    source = conform_to_serving(current)
    src = source.select(*[F.col(c).alias(f"__s_{c}") for c in source.columns])
    joined = serving.join(src, _same_flight(serving, src, "__s_"), "full")
    given = F.col("__s_date").isNotNull()
    merged = joined.select(
        "id", *[F.when(given, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c) for c in source.columns]
    ).checkpoint()  # joined once, though ids are given to some rows only
    added = assign_row_ids(merged.where("id is null").drop("id"), max_id(serving), stable=True)
    return merged.where("id is not null").unionByName(added)


def month_rows(flights: DataFrame, serving: DataFrame, month: datetime.date) -> DataFrame:
    """What the serving table should hold for one month: each of its flights once, conformed, with an id.

    ``flights`` has one row per flight.  A flight that the table holds keeps its smallest id; others get new ones above
    the table's largest.  Flights that break a length limit are left out.
    """
    source = conform_to_serving(flights.where(in_month(month) & within_serving_limits()))
    ids = serving.where(in_month(month)).groupBy(*FLIGHT_KEY).agg(F.min("id").alias("id"))
    known = source.join(ids, FLIGHT_KEY, "left").select(*SERVING_COLUMNS).checkpoint()
    added = assign_row_ids(known.where("id is null").drop("id"), max_id(serving))
    return known.where("id is not null").unionByName(added)


def reload_month(spark: SparkSession, store: str, flights: DataFrame, month: datetime.date) -> None:
    """Replace one month of the store by the flights given, in one commit.

    Only that month is written: the manifest hides it in the earlier folders, so other months stay where they lie.
    If the month already holds just these rows, no version is committed.
    """
    ensure_checkpoint_dir(spark)
    version = current_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"serving store {store} has no committed version")
    table = read_version(spark, version)
    folder = _write_data(store, month_rows(flights, table, month))
    before, after = table.where(in_month(month)), spark.read.schema(SERVING_SCHEMA).parquet(folder)
    if before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty():
        return
    folders, replaced = data_folders(spark, version), replaced_months(spark, version)
    hidden = {f: sorted({*replaced.get(f, []), month.replace(day=1)}) for f in folders}
    publish(spark, store, [*folders, folder], replaced=hidden)


def upsert_received(received: DataFrame, changed: DataFrame | None, serving: DataFrame, start: DataFrame) -> DataFrame:
    """The serving table after the flights named in ``changed`` (flight keys) took their latest received version.

    ``received`` has one row per flight; None for ``changed`` means all of them.
    A flight whose latest version breaks a length limit gets back its rows of
    ``start``, the table before the first delivery, and loses an added row.
    """
    touched = received if changed is None else received.join(changed.select(*FLIGHT_KEY), FLIGHT_KEY, "left_semi")
    refused = touched.where(~within_serving_limits()).select(*FLIGHT_KEY)
    kept = serving.join(refused, FLIGHT_KEY, "left_anti").unionByName(start.join(refused, FLIGHT_KEY, "left_semi"))
    return merge_current(touched.where(within_serving_limits()), kept.select(*SERVING_COLUMNS))


def reconcile_serving(flights: DataFrame, serving: DataFrame) -> DataFrame:
    """Flights that the serving table lacks, holds with other facts, should not hold, or holds more than once.

    Returns the flight key, status (missing, stale, unexpected or current), serving_rows and differing_columns.
    """
    facts = [c for c in FACT_COLUMNS if c not in FLIGHT_KEY]
    source = conform_to_serving(loadable_current_flights(flights)).select(*FLIGHT_KEY, F.struct(*facts).alias("source"))
    held = serving.dropna(subset=FLIGHT_KEY).select(*FLIGHT_KEY, F.struct(*facts).alias("held"))
    differs = [F.max(~F.col(f"source.{c}").eqNullSafe(F.col(f"held.{c}"))).alias(f"__{c}") for c in facts]
    compared = (
        source.join(held, FLIGHT_KEY, "full")
        .groupBy(*FLIGHT_KEY)
        .agg(F.count("source").alias("expected"), F.count("held").alias("serving_rows"), *differs)
    )
    differing = F.array_compact(F.array(*[F.when(F.col(f"__{c}"), F.lit(c)) for c in facts]))
    in_both = (F.col("expected") > 0) & (F.col("serving_rows") > 0)
    status = (
        F.when(F.col("serving_rows") == 0, "missing")
        .when(F.col("expected") == 0, "unexpected")
        .when(F.size("differing_columns") > 0, "stale")
        .otherwise("current")
    )
    return (
        compared.withColumn("differing_columns", F.when(in_both, differing).otherwise(F.array().cast("array<string>")))
        .withColumn("status", status)
        .where((F.col("status") != "current") | (F.col("serving_rows") > 1))
        .select(*FLIGHT_KEY, "status", "serving_rows", "differing_columns")
    )


def quantile_buckets(table: DataFrame, column: str, buckets: int) -> DataFrame:
    """The values of a column of codes or dates, in order, dealt into buckets that hold about as many rows each."""
    counts = table.groupBy(column).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("count").over(Window.partitionBy())
    # A value's middle row decides, so that one value with many rows does not leave a bucket empty before it.
    return counts.select(column, F.floor((before + F.col("count") / 2) / total * buckets).cast("int").alias(f"__{column}"))


def clustering_key(columns: Sequence[str], bits: int) -> Column:
    """The bits of several bucket numbers in turn, highest first, so that near keys are near in every column."""
    key = F.lit(0)
    for bit in reversed(range(bits)):
        for column in columns:
            key = F.shiftleft(key, 1).bitwiseOR(F.shiftright(F.coalesce(f"__{column}", F.lit(0)), bit).bitwiseAND(F.lit(1)))
    return key


def write_clustered(serving: DataFrame, path: str, slices: int | None = None) -> None:
    """Write the serving table so that a filter on any of its indexed columns skips data.

    Date, carrier, origin and destination count alike: rows are sorted by the interleaved bits of
    their quantiles.  Each file covers a narrow range of every column, and the statistics in its footer let scans
    pass over it.  The day part, with four values, becomes a folder level.  There is a slice for every million
    rows, and 64 at least.  The earlier copy is replaced completely.
    """
    slices = slices or max(LEAST_SLICES, serving.count() // SLICE_ROWS)
    keyed = serving
    for column in CLUSTERED_COLUMNS:
        keyed = keyed.join(quantile_buckets(serving, column, 1 << BUCKET_BITS), column, "left")
    (
        keyed.withColumn("__key", clustering_key(CLUSTERED_COLUMNS, BUCKET_BITS))
        .select(*serving.columns, "__key")
        .repartitionByRange(slices, "__key", "date")
        .sortWithinPartitions("day_part", "__key", "date")
        .drop("__key")
        .write.mode("overwrite")
        .partitionBy("day_part")
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The clustered copy read back with the serving schema and column order."""
    return spark.read.schema(SERVING_SCHEMA).parquet(path).select(*SERVING_COLUMNS)
