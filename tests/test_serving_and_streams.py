"""Serving-table loads and merges, and streaming jobs that must survive restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import same_rows
from contrail.plans import serving
from contrail.schemas import FLIGHT_COLUMNS
from contrail.session import read_table
from contrail.streaming import flight_stream


def _store(spark, sf001, scratch_dir):
    store = f"{scratch_dir}/serving"
    return store, serving.open_serving_store(spark, store, read_table(spark, sf001, "loaded_flights"))


def test_bounded_load_twice_appends_twice(spark, sf001, scratch_dir):
    flights = read_table(spark, sf001, "flights")
    store, table = _store(spark, sf001, scratch_dir)
    start = table.count()
    top = serving.max_id(table)
    for _ in range(2):
        serving.append_to_serving(spark, store, serving.rows_to_load(flights, serving.read_serving(spark, store)))
    after = serving.read_serving(spark, store)
    assert after.count() == start + 20_000
    ids = [r.id for r in after.where(F.col("id") > top).select("id").collect()]
    assert sorted(ids) == list(range(top + 1, top + 20_001))


def test_new_flights_load_once(spark, sf001, scratch_dir):
    flights = read_table(spark, sf001, "flights")
    store, table = _store(spark, sf001, scratch_dir)
    added = serving.new_flights(flights, table)
    n = added.count()
    serving.append_to_serving(spark, store, added)
    assert serving.new_flights(flights, serving.read_serving(spark, store)).count() == 0
    assert serving.read_serving(spark, store).count() == table.count() + n


def test_a_load_copies_nothing_and_shows_only_when_committed(spark, sf001, scratch_dir):
    import os

    path = f"{sf001}/loaded_flights.parquet"
    store = f"{scratch_dir}/serving"
    table = serving.open_serving_store(spark, store, path)
    first = serving.current_version(spark, store)
    assert serving.data_folders(spark, first) == [path]
    rows = serving.rows_to_load(read_table(spark, sf001, "flights"), table)
    serving.append_to_serving(spark, store, rows)
    folders = serving.data_folders(spark, serving.current_version(spark, store))
    assert folders[0] == path and spark.read.parquet(*folders[1:]).count() == 10_000
    assert serving.read_version(spark, first).count() == table.count()  # earlier versions stay readable
    # A load that stopped before its manifest was complete is invisible.
    stopped = serving.publish(spark, store, folders[1:])
    os.remove(f"{stopped}/_SUCCESS")
    assert serving.read_serving(spark, store).count() == table.count() + 10_000


def test_filters_on_each_indexed_column_skip_row_groups(spark, sf001, scratch_dir):
    import glob

    table = read_table(spark, sf001.replace("0.01", "0.1"), "loaded_flights")
    serving.write_clustered(table, f"{scratch_dir}/clustered")
    ok, why = same_rows(serving.read_clustered(spark, f"{scratch_dir}/clustered").toPandas(), table.toPandas())
    assert ok, why
    groups = []
    for path in glob.glob(f"{scratch_dir}/clustered/*/*.parquet"):
        footer = pq.ParquetFile(path).metadata
        for i in range(footer.num_row_groups):
            columns = (footer.row_group(i).column(j) for j in range(footer.num_columns))
            groups.append({c.path_in_schema: c.statistics for c in columns})
    for column in serving.CLUSTERED_COLUMNS:
        values = [r[0] for r in table.groupBy(column).count().dropna().orderBy("count").select(column).collect()]
        read = [sum(g[column].has_min_max and g[column].min <= v <= g[column].max for g in groups) / len(groups) for v in values]
        assert sum(read) / len(read) < 0.7, (column, read)


def test_merge_keeps_ids_and_reruns_change_nothing(spark, sf001, scratch_dir):
    flights = read_table(spark, sf001, "flights")
    store, table = _store(spark, sf001, scratch_dir)
    old_ids = {r.id for r in table.select("id").collect()}
    top = max(old_ids)
    merged = serving.merge_into_serving(flights, table)
    serving.replace_serving(spark, store, merged)
    once = serving.read_serving(spark, store)
    ids = [r.id for r in once.select("id").collect()]
    assert len(ids) == len(set(ids)) and old_ids <= set(ids) and all(i > top for i in set(ids) - old_ids)
    again = serving.merge_into_serving(flights, once)
    ok, why = same_rows(again.toPandas(), once.toPandas())
    assert ok, why


def _split_flights(spark, sf001, folder, parts=3, only=None):
    """Write the flight table as several files in ingestion order, to arrive in several batches."""
    t = pq.read_table(f"{sf001}/flights.parquet").sort_by("ingested_at")
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        if only is None or i in only:
            pq.write_table(t.slice(i * step, step), f"{folder}/part-{i}.parquet")


def test_stream_totals_survive_a_restart(spark, sf001, scratch_dir):
    import os

    src = f"{scratch_dir}/landing"
    os.makedirs(src)
    cp, table = f"{scratch_dir}/cp", f"{scratch_dir}/totals"
    # The job runs, stops, and is started again after more files have landed.
    _split_flights(spark, sf001, src, only={0})
    flight_stream.publish_airline_delay_totals(flight_stream.flight_stream(spark, src, files_per_batch=1), cp, table)
    _split_flights(spark, sf001, src, only={1, 2})
    flight_stream.publish_airline_delay_totals(flight_stream.flight_stream(spark, src, files_per_batch=1), cp, table)
    got = spark.read.parquet(table).toPandas()
    flights = read_table(spark, sf001, "flights")
    both = F.col("departure_delay").isNotNull() & F.col("arrival_delay").isNotNull()
    expected = flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(both).alias("measured_flights"),
        F.avg(F.when(both, (F.col("departure_delay") + F.col("arrival_delay")) / 2)).alias("avg_delay"),
    ).toPandas()
    ok, why = same_rows(got, expected, rel=1e-9)
    assert ok, why


def test_stream_dedupe_over_batches(spark, sf001, scratch_dir):
    import os

    src = f"{scratch_dir}/landing"
    os.makedirs(src)
    _split_flights(spark, sf001, src)
    flight_stream.write_distinct_records(flight_stream.flight_stream(spark, src, files_per_batch=1), f"{scratch_dir}/cp", f"{scratch_dir}/out")
    got = spark.read.parquet(f"{scratch_dir}/out").select(*FLIGHT_COLUMNS)
    assert got.count() == read_table(spark, sf001, "flights").distinct().count()
    assert got.distinct().count() == got.count()


def test_stream_upsert_matches_the_batch_merge(spark, sf001, scratch_dir):
    store = f"{scratch_dir}/serving"
    initial = read_table(spark, sf001, "loaded_flights")
    serving.open_serving_store(spark, store, initial)
    flight_stream.upsert_serving_from_stream(
        flight_stream.flight_stream(spark, sf001, glob="flights.parquet"), f"{scratch_dir}/cp", store
    )
    got = serving.read_serving(spark, store)
    expected = serving.merge_into_serving(read_table(spark, sf001, "flights"), initial)
    ok, why = same_rows(got.drop("id").toPandas(), expected.drop("id").toPandas())
    assert ok, why


def _loaded(spark, flights, serving_rows):
    """The flights as rows that an earlier load put in the serving table."""
    return serving.merge_into_serving(spark.createDataFrame(flights), serving_rows).join(serving_rows, "id", "left_anti")


def test_stream_upsert_in_batches_between_other_loads(spark, sf001, scratch_dir):
    """Values made up for the test: an over-long tail number supersedes a version that an earlier batch applied."""
    import os

    src, cp, store = (f"{scratch_dir}/{n}" for n in ("landing", "cp", "serving"))
    os.makedirs(src)
    flights = read_table(spark, sf001, "flights").where("length(tail_number) <= 20").limit(400)
    good = serving.loadable_current_flights(flights).select(*FLIGHT_COLUMNS).toArrow()
    initial = read_table(spark, sf001, "loaded_flights").limit(300)
    serving.open_serving_store(spark, store, initial.unionByName(_loaded(spark, good.slice(0, 20), initial)))
    first = spark.createDataFrame(good)
    hours = F.col("ingested_at") + F.expr("interval 9 hours")
    longer = spark.createDataFrame(good.slice(0, 50)).withColumns({"tail_number": F.repeat(F.lit("N"), 30), "ingested_at": hours})
    fresh = spark.createDataFrame(good.slice(60, 50)).withColumns({"departure_delay": F.lit(7.0), "ingested_at": hours})
    batches = [first, longer, fresh]
    start = serving.read_serving(spark, store)
    for i, batch in enumerate(batches):
        pq.write_table(batch.toArrow(), f"{src}/part-{i}.parquet")
        flight_stream.upsert_serving_from_stream(flight_stream.flight_stream(spark, src), cp, store)
        # Another load writes a version of its own between the batches.
        serving.replace_serving(spark, store, serving.read_serving(spark, store))
    got = serving.read_serving(spark, store)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    expected = serving.merge_into_serving(everything, start)
    ok, why = same_rows(got.drop("id").toPandas(), expected.drop("id").toPandas())
    assert ok, why
    assert got.select("id").distinct().count() == got.count()
    assert start.select("id").join(got, "id", "left_anti").count() == 0
