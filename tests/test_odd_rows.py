"""Hand-built rows with the awkward cases: NULL, NaN, out-of-range hours, repeats and ties."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from contrail.functions import day_part, delay_bucket, distance_band, long_haul_flag, time_of_day
from contrail.operators.graph import connected_components, two_hop_reach
from contrail.operators.versions import latest_per_key
from contrail.plans import analytics
from contrail.schemas import FLIGHT_SCHEMA

NAN = float("nan")
TS = datetime.datetime(2025, 1, 2, 3, 4, 5)


def flight(**kv):
    row = {f.name: None for f in FLIGHT_SCHEMA.fields}
    row["ingested_at"] = TS
    row.update(kv)
    return tuple(row[f.name] for f in FLIGHT_SCHEMA.fields)


def flights_df(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def test_day_part_and_long_haul_edges(spark):
    df = spark.createDataFrame(
        [(h, d) for h, d in [(None, None), (-1, NAN), (0, 1000.0), (6, 1000.5), (11, 250.0), (12, 2000.0), (18, 2000.1), (24, 499.9)]],
        "h int, d double",
    )
    out = df.select(
        day_part("h").alias("p"), time_of_day("h").alias("t"), long_haul_flag("d").alias("l"), distance_band("d").alias("b")
    ).collect()
    assert [r.p for r in out] == ["Night", "Night", "Night", "Morning", "Morning", "Day", "Evening", "Night"]
    assert out[3].t == "Утро/Morning" and out[0].t == "Ночь/Night"
    assert [r.l for r in out] == [False, False, False, True, False, True, True, False]
    assert [r.b for r in out] == ["unknown", "unknown", "500-1000", "1001-2000", "250-499", "1001-2000", "over 2000", "250-499"]


def test_delay_buckets(spark):
    df = spark.createDataFrame([(-5.0,), (0.0,), (14.9,), (15.0,), (239.0,), (240.0,), (999.0,), (-15.0,)], "d double")
    assert [r[0] for r in df.select(delay_bucket("d")).collect()] == [-15, 0, 0, 15, 225, 240, 240, -15]


def test_latest_version_wins_and_ties_take_larger_values(spark):
    later = datetime.datetime(2025, 2, 1)
    key = dict(date=datetime.date(2025, 1, 6), airline="AA", flight_number=7, origin_airport="X")
    rows = [
        flight(**key, departure_delay=1.0),
        flight(**key, departure_delay=5.0, ingested_at=later),
        flight(**key, departure_delay=None, ingested_at=later),  # NULL is lowest in a tie
        flight(**key, departure_delay=5.0, ingested_at=later),  # exact repeat
        flight(date=None, airline="AA", flight_number=7, origin_airport="X"),  # incomplete key dropped
    ]
    out = latest_per_key(flights_df(spark, rows), ["date", "airline", "flight_number", "origin_airport"], ["ingested_at"]).collect()
    assert len(out) == 1 and out[0].departure_delay == 5.0 and out[0].versions == 4


def test_two_hop_reach_against_brute_force(spark):
    import random

    rnd = random.Random(3)
    nodes = [f"N{i:03d}" for i in range(150)]
    edges = {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(600)}
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    got = {r.src: (r.direct, r.within_two) for r in two_hop_reach(df).collect()}
    out = {}
    for s, d in edges:
        if s != d:
            out.setdefault(s, set()).add(d)
    expected = {}
    for s, ds in out.items():
        reach = set(ds)
        for m in ds:
            reach |= out.get(m, set())
        reach.discard(s)
        expected[s] = (len(ds), len(reach))
    assert got == expected


def test_components_against_brute_force(spark):
    edges = [("A", "B"), ("B", "C"), ("D", "E"), ("F", "F")]
    nodes = spark.createDataFrame([(n,) for n in "ABCDEFG"], "node string")
    got = {r.node: (r.component, r.component_size) for r in connected_components(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2), "F": ("F", 1), "G": ("G", 1)}


def test_rotation_chain_breaks_and_late_runs(spark):
    d = datetime.date(2025, 3, 3)
    legs = [
        flight(tail_number="T1", date=d, cancelled=0, departure_hour=6, origin_airport="A", destination_airport="B", late_aircraft_delay=5.0),
        flight(tail_number="T1", date=d, cancelled=0, departure_hour=9, origin_airport="B", destination_airport="C", late_aircraft_delay=3.0),
        flight(tail_number="T1", date=d, cancelled=0, departure_hour=12, origin_airport="X", destination_airport="D", late_aircraft_delay=0.0),
        flight(tail_number="T1", date=d, cancelled=0, departure_hour=15, origin_airport=None, destination_airport="E", late_aircraft_delay=1.0),
        flight(tail_number="T1", date=d, cancelled=1, departure_hour=16, origin_airport="E", destination_airport="F"),
    ]
    out = analytics.aircraft_rotation_checks(flights_df(spark, legs)).collect()
    assert [(r.legs, r.breaks, r.longest_late_chain) for r in out] == [(4, 2, 2)]


def test_daily_traffic_counts_both_ends_without_nulls(spark):
    d = datetime.date(2025, 3, 3)
    rows = [flight(date=d, origin_airport="A", destination_airport="B"), flight(date=d, origin_airport="A", destination_airport=None)]
    got = {(r.airport, r.departures, r.arrivals) for r in analytics.daily_airport_traffic(flights_df(spark, rows)).collect()}
    assert got == {("A", 2, 0), ("B", 0, 1)}


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf001):
    from contrail import jobs

    plan = jobs.top_delayed_airlines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(departure_delay), IsNotNull(arrival_delay)]" in plan
    assert "ReadSchema: struct<airline:string,departure_delay:double,arrival_delay:double>" in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    from contrail import jobs

    for name in ["top_cancellation_airports", "airline_monthly_performance", "aircraft_rotation_checks", "airport_scorecard"]:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name


