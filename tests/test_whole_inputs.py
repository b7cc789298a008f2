"""Results do not depend on prefixes, round limits, arrival order or how a table is stored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.operators import graph, sampling


def test_components_of_a_long_chain(spark):
    nodes = spark.createDataFrame([(f"{i:02}",) for i in range(12)], "node string")
    edges = spark.createDataFrame([(f"{i:02}", f"{i + 1:02}") for i in range(11)], "src string, dst string")
    assert {r["component"] for r in graph.connected_components(nodes, edges).collect()} == {"00"}


def test_sample_ignores_how_files_are_split(spark, sf001):
    def drawn():
        table = spark.read.parquet(f"{sf001}/flights.parquet")
        return sampling.bernoulli_sample(table, 0.05, 11).agg(F.count("*"), F.sum("flight_number")).first()

    whole = drawn()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert drawn() == whole and whole[0] > 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_table_of_part_files(spark, sf0001, scratch_dir, parts):
    flights = spark.read.parquet(f"{sf0001}/flights.parquet")
    flights.repartition(parts).write.parquet(f"{scratch_dir}/flights.parquet")
    assert jobs.stream_dedupe_flights(spark, scratch_dir).count() == flights.distinct().count()
    assert jobs.stream_airline_delay_totals(spark, scratch_dir).agg(F.sum("flights")).first()[0] == flights.count()
