"""Jobs started again under the same run name go on where they stopped."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.session import RUN_NAME_CONF, read_table


@pytest.fixture()
def named_run(spark):
    spark.conf.set(RUN_NAME_CONF, uuid.uuid4().hex)
    yield
    spark.conf.unset(RUN_NAME_CONF)


def test_new_flights_load_once_per_named_run(spark, sf0001, named_run):
    assert jobs.load_new_flights_once(spark, sf0001).count() > 0
    assert jobs.load_new_flights_once(spark, sf0001).count() == 0


def test_stream_totals_stay_right_in_a_named_run(spark, sf0001, named_run):
    first = jobs.stream_airline_delay_totals(spark, sf0001).agg(F.sum("flights")).first()[0]
    again = jobs.stream_airline_delay_totals(spark, sf0001).agg(F.sum("flights")).first()[0]
    assert first == again == read_table(spark, sf0001, "flights").count()
