"""Approximate results stay within their stated error; models meet their quality bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import network
from contrail.session import read_table


def test_distinct_estimates_within_bounds(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    exact = {
        r.airline: (r.a, r.r)
        for r in flights.groupBy("airline")
        .agg(
            F.countDistinct("tail_number").alias("a"),
            F.countDistinct(F.when(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull(),
                                   F.struct("origin_airport", "destination_airport"))).alias("r"),
        )
        .collect()
    }
    for r in jobs.approx_distinct_aircraft(spark, sf001).collect():
        assert abs(r.aircraft - exact[r.airline][0]) <= 0.05 * exact[r.airline][0] + 1
    for r in jobs.approx_distinct_routes(spark, sf001).collect():
        assert abs(r.routes - exact[r.airline][1]) <= 0.05 * exact[r.airline][1] + 1


def test_quantiles_are_observed_values_with_close_ranks(spark, sf001):
    pdf = read_table(spark, sf001, "flights").select("origin_airport", "departure_delay").toPandas()
    pdf = pdf[pdf.departure_delay.notna()]
    groups = {k: np.sort(g.departure_delay.values) for k, g in pdf.groupby(pdf.origin_airport.astype(object), dropna=False)}
    for r in jobs.approx_delay_quantiles(spark, sf001).collect():
        vals = groups[r.origin_airport if r.origin_airport is not None else np.nan] if r.origin_airport is not None else None
        if vals is None:
            continue
        assert r.flights == len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = np.searchsorted(vals, v, "left") + 1
            hi = np.searchsorted(vals, v, "right")
            target = q * len(vals)
            assert v in vals and (lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1)


def test_sample_size_per_stratum(spark, sf001):
    sample = jobs.stratified_flight_sample(spark, sf001)
    sizes = {r.airline: r["count"] for r in sample.groupBy("airline").count().collect()}
    for r in read_table(spark, sf001, "flights").groupBy("airline").count().collect():
        n, k = r["count"], sizes.get(r.airline, 0)
        margin = 3 * math.sqrt(0.0099 * n) + 1
        assert 0.01 * n - margin <= k <= 0.01 * n + margin
    again = jobs.stratified_flight_sample(spark, sf001)
    assert sample.exceptAll(again).count() == 0


def test_cancellation_model_quality(spark, sf001):
    scored = jobs.cancellation_risk_model(spark, sf001)
    flights = read_table(spark, sf001, "flights").where(F.col("cancelled").isin(0, 1))
    keys = ["date", "airline", "flight_number", "origin_airport", "ingested_at"]
    j = scored.join(flights.select(*keys, "cancelled").dropDuplicates(), keys).toPandas()
    y, s = j.cancelled.values, j.p_cancel.values
    pos = y.sum()
    assert ((s >= 0) & (s <= 1)).all()
    if pos >= 50:
        ranks = pd.Series(s).rank().values
        auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(y) - pos))
        assert auc >= 0.55
        assert 0.5 * y.mean() <= s.mean() <= 2 * y.mean()


def test_arrival_delay_model_quality(spark, sf001):
    pdf = jobs.arrival_delay_model(spark, sf001).toPandas()
    err = pdf.predicted_arrival_delay - pdf.arrival_delay
    assert math.sqrt((err**2).mean()) <= 14 and abs(err.mean()) <= 2


def test_pagerank_matches_power_iteration(spark, sf001):
    t = read_table(spark, sf001, "flights").select("origin_airport", "destination_airport").toPandas().astype(object)
    nodes = sorted(set(t.origin_airport.dropna()) | set(t.destination_airport.dropna()))
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    e = t.dropna()
    e = e[e.origin_airport != e.destination_airport]
    w = np.zeros((n, n))
    for (o, d), c in e.groupby(["origin_airport", "destination_airport"]).size().items():
        w[idx[o], idx[d]] += c
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        nr = 0.15 / n + 0.85 * ((r[out > 0] / out[out > 0]) @ w[out > 0] + r[out == 0].sum() / n)
        if np.abs(nr - r).max() < 1e-15:
            break
        r = nr
    got = {row.airport: row.rank for row in jobs.airport_pagerank(spark, sf001).collect()}
    assert max(abs(got[c] - r[idx[c]]) / r[idx[c]] for c in nodes) < 1e-3


def test_network_jobs_read_flights_once(spark, sf001):
    """After the route table is taken, no plan of the network jobs goes back to the flights."""
    flights = read_table(spark, sf001, "flights")
    for job in (network.airport_components, network.hub_hop_distance, network.airport_pagerank, network.two_leg_reach):
        assert not job(flights).inputFiles()
    assert not network.route_table(flights).inputFiles()
