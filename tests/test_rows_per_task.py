"""Steps that hold rows in memory hold a bounded number of them in each task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import  models, serving
from contrail.schemas import FLIGHT_COLUMNS
from contrail.session import read_table


@pytest.mark.parametrize("reduce", [serving.current_flights])
def test_no_task_sorts_its_whole_input(spark, sf0001, reduce):
    plan = reduce(read_table(spark, sf0001, "flights"))._jdf.queryExecution().executedPlan().toString()
    _, _, before_the_shuffle = plan.rpartition("Exchange hashpartitioning")
    assert "Scan parquet" in before_the_shuffle
    assert "Sort" not in before_the_shuffle and "Aggregate" not in before_the_shuffle
    assert plan.count("Exchange hashpartitioning") == 1


def test_training_rows_are_dealt_over_tasks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(models, "TASK_ROWS", 100)
    flights = read_table(spark, sf0001, "flights").where("date is not null").limit(2000).coalesce(1)
    train = models._schedule_features(flights).withColumn("label", F.lit(0.0))
    sizes = models._dealt(train).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == train.count() and sizes.max() < 300


def test_a_first_delivery_changes_every_flight_received(spark, sf0001):
    table = read_table(spark, sf0001, "loaded_flights")
    received = serving.current_flights(read_table(spark, sf0001, "flights")).select(*FLIGHT_COLUMNS)
    whole = serving.upsert_received(received, None, table, table).drop("id")
    named = serving.upsert_received(received, received, table, table).drop("id")
    assert whole.count() > table.count()
    assert whole.exceptAll(named).isEmpty() and named.exceptAll(whole).isEmpty()
