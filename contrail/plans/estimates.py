"""Approximate per-group statistics and samples for fast exploration of the flight fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.sampling import bernoulli_sample
from contrail.operators.sketches import approx_distinct, approx_quantiles, pair_or_null

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Per origin: exact count of departure delays and their estimated median, 90th and 99th percentiles."""
    return approx_quantiles(
        flights, ["origin_airport"], "departure_delay", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], count_name="flights"
    )


def approx_distinct_aircraft(flights: DataFrame) -> DataFrame:
    """Per carrier: exact row count and estimated number of distinct aircraft."""
    return flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"), approx_distinct(F.col("tail_number")).alias("aircraft")
    )


def approx_distinct_routes(flights: DataFrame) -> DataFrame:
    """Per carrier: estimated number of distinct directed routes."""
    return flights.groupBy("airline").agg(
        approx_distinct(pair_or_null("origin_airport", "destination_airport")).alias("routes")
    )


def stratified_flight_sample(flights: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """About ``fraction`` of every carrier's rows, each kept independently."""
    return bernoulli_sample(flights, fraction, seed)
