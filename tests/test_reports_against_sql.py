"""Every report with SQL text gives the same rows in Spark as in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import same_rows
from contrail import jobs
from contrail.plans.sql import all_report_sql

TABLES = ["flights", "airlines", "airports", "flight_files", "loaded_flights"]
REPORTS = sorted(all_report_sql())


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, duck, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    expected = duck.execute(all_report_sql()[name]).df()
    ok, why = same_rows(got, expected, rel=1e-6)
    assert ok, f"{name}: {why}"


def test_every_report_has_a_job():
    missing = [n for n in REPORTS if not hasattr(jobs, n)]
    assert not missing
