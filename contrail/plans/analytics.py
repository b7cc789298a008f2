"""Operational analytics over the flight fact: carriers, routes, airports, aircraft and calendar.

All reports aggregate with Spark's partial (map-side) and final hash
aggregates, so a hot key such as the hub airport or the largest carrier is
pre-reduced in every task before the shuffle.  Windows run only over already
aggregated rows, except where an order inside a small group is the point
(an aircraft's legs of one day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import (
    count_where,
    delay_bucket,
    delay_midpoint,
    distance_band,
    flight_month,
    haversine_miles,
    iso_weekday,
    percent,
    utc_date,
)
from contrail.operators.relational import asc_last, top_k
from contrail.schemas import DELAY_CAUSES, FLIGHT_COLUMNS

ON_TIME_MINUTES = 15.0
LATE_DELIVERY_DAYS = 2
FLIGHT_SPEED_MPH = 500.0


def _count() -> F.Column:
    return F.count(F.lit(1))


def airline_monthly_performance(flights: DataFrame, on_time_minutes: float = ON_TIME_MINUTES) -> DataFrame:
    """Per carrier and month: volume, cancellations, diversions, arrivals, on-time rate and mean arrival delay."""
    arr = F.col("arrival_delay")
    return (
        flights.where(F.col("date").isNotNull())
        .groupBy("airline", flight_month().alias("flight_month"))
        .agg(
            _count().alias("flights"),
            count_where(F.col("cancelled") == 1).alias("cancelled"),
            count_where(F.col("diverted") == 1).alias("diverted"),
            F.count(arr).alias("arrivals"),
            count_where(arr < F.lit(on_time_minutes)).alias("on_time"),
            F.avg(arr).alias("avg_arrival_delay"),
        )
        .withColumn("on_time_pct", percent("on_time", "arrivals"))
        .select(
            "airline", "flight_month", "flights", "cancelled", "diverted", "arrivals", "on_time", "on_time_pct",
            "avg_arrival_delay",
        )
    )


def airline_monthly_rank(flights: DataFrame, on_time_minutes: float = ON_TIME_MINUTES) -> DataFrame:
    """Carriers ranked within each month by on-time arrival rate; ties share a rank."""
    arr = F.col("arrival_delay")
    monthly = (
        flights.where(F.col("date").isNotNull() & F.col("airline").isNotNull())
        .groupBy(flight_month().alias("flight_month"), "airline")
        .agg(F.count(arr).alias("arrivals"), count_where(arr < F.lit(on_time_minutes)).alias("on_time"))
        .where(F.col("arrivals") > 0)
        .withColumn("on_time_pct", percent("on_time", "arrivals"))
    )
    w = Window.partitionBy("flight_month").orderBy(F.col("on_time_pct").desc())
    return monthly.select(
        "flight_month", "airline", "arrivals", "on_time_pct", F.rank().over(w).cast("int").alias("rank")
    )


def route_performance(flights: DataFrame) -> DataFrame:
    """Per directed route: volume, cancellations, mean delays and the range of reported distances."""
    return (
        flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .groupBy("origin_airport", "destination_airport")
        .agg(
            _count().alias("flights"),
            count_where(F.col("cancelled") == 1).alias("cancelled_flights"),
            F.avg("departure_delay").alias("avg_departure_delay"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
        )
    )


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Per carrier, one row per delay cause: minutes, flights with that cause and its share of the minutes."""
    aggs = []
    for label, column in DELAY_CAUSES:
        aggs.append(F.coalesce(F.sum(column), F.lit(0.0)).alias(f"m_{label}"))
        aggs.append(count_where(F.col(column) > 0).alias(f"n_{label}"))
    wide = flights.groupBy("airline").agg(*aggs)
    total = None
    for label, _ in DELAY_CAUSES:
        total = F.col(f"m_{label}") if total is None else total + F.col(f"m_{label}")
    wide = wide.withColumn("__total", total)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("cause"),
                F.col(f"m_{label}").alias("minutes"),
                F.col(f"n_{label}").alias("flights_with_cause"),
                (F.try_divide(F.col(f"m_{label}"), F.col("__total")) * F.lit(100.0)).alias("share_pct"),
            )
            for label, _ in DELAY_CAUSES
        ]
    )
    return wide.select("airline", F.inline(rows))


# Cancellation reason codes and their report columns: A carrier, B weather, C air system, D security.
CANCELLATION_REASONS: list[tuple[str, str]] = [("A", "reason_a"), ("B", "reason_b"), ("C", "reason_c"), ("D", "reason_d")]


def cancellation_reason_pivot(flights: DataFrame) -> DataFrame:
    """Per carrier with cancellations: counts by reason code, other codes, missing reasons and the total."""
    reason = F.col("cancellation_reason")
    known = [code for code, _ in CANCELLATION_REASONS]
    return (
        flights.where(F.col("cancelled") == 1)
        .groupBy("airline")
        .agg(
            *[count_where(reason == F.lit(code)).alias(name) for code, name in CANCELLATION_REASONS],
            count_where(reason.isNotNull() & ~reason.isin(*known)).alias("reason_other"),
            count_where(reason.isNull()).alias("reason_missing"),
            _count().alias("cancelled_total"),
        )
    )


def daily_airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per airport and day, from one pass: each row is counted at both ends."""
    ends = flights.where(F.col("date").isNotNull()).select(
        "date",
        F.inline(
            F.array(
                F.struct(F.col("origin_airport").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("destination_airport").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ),
    )
    return (
        ends.where(F.col("airport").isNotNull())
        .groupBy("airport", "date")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    )


def hourly_departure_profile(flights: DataFrame) -> DataFrame:
    """Per origin and departure hour as stored: departures and share of the origin's departures."""
    counts = flights.groupBy("origin_airport", "departure_hour").agg(_count().alias("departures"))
    w = Window.partitionBy("origin_airport")
    return counts.withColumn("share_pct", percent(F.col("departures"), F.sum("departures").over(w)))


def airline_rolling_delay(flights: DataFrame, days: int = 7) -> DataFrame:
    """Per carrier and day: flights, mean arrival delay, and both over the trailing ``days`` days.

    The window runs over daily aggregates, so its size is carriers times days,
    independent of the flight volume.  Days without rows are simply absent
    from the range frame, which counts them as empty.
    """
    daily = (
        flights.where(F.col("date").isNotNull() & F.col("airline").isNotNull())
        .groupBy("airline", "date")
        .agg(
            _count().alias("flights"),
            F.sum("arrival_delay").alias("__sum_arr"),
            F.count("arrival_delay").alias("__n_arr"),
        )
        .withColumn("__day", F.unix_date("date"))
    )
    w = Window.partitionBy("airline").orderBy("__day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "airline",
        "date",
        "flights",
        F.try_divide(F.col("__sum_arr"), F.col("__n_arr").cast("double")).alias("avg_arrival_delay"),
        F.sum("flights").over(w).alias("rolling_7d_flights"),
        F.try_divide(F.sum("__sum_arr").over(w), F.sum("__n_arr").over(w).cast("double")).alias(
            "rolling_7d_avg_arrival_delay"
        ),
    )


def airport_carrier_share(flights: DataFrame) -> DataFrame:
    """Per origin and carrier: departures, share, and the origin's Herfindahl-Hirschman concentration index."""
    counts = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport", "airline")
        .agg(_count().alias("departures"))
    )
    w = Window.partitionBy("origin_airport")
    shared = counts.withColumn("share_pct", percent(F.col("departures"), F.sum("departures").over(w)))
    return shared.withColumn("airport_hhi", F.sum(F.col("share_pct") * F.col("share_pct")).over(w))


def distance_band_performance(flights: DataFrame) -> DataFrame:
    """Per distance band: flights, cancellation percentage and mean arrival delay."""
    return (
        flights.groupBy(distance_band().alias("distance_band"))
        .agg(
            _count().alias("flights"),
            count_where(F.col("cancelled") == 1).alias("__cancelled"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
        )
        .select("distance_band", "flights", percent("__cancelled", "flights").alias("cancel_pct"), "avg_arrival_delay")
    )


def departure_delay_histogram(flights: DataFrame, width: int = 15, cap: int = 240) -> DataFrame:
    """Per carrier: departure delays in ``width``-minute buckets, with each bucket's share."""
    counts = (
        flights.where(F.col("departure_delay").isNotNull())
        .groupBy("airline", delay_bucket("departure_delay", width, cap).alias("bucket_start"))
        .agg(_count().alias("flights"))
    )
    w = Window.partitionBy("airline")
    return counts.withColumn("share_pct", percent(F.col("flights"), F.sum("flights").over(w)))


def weekday_performance(flights: DataFrame) -> DataFrame:
    """Per ISO weekday of the date: volume, cancellations, departure delay and stored weekdays that disagree."""
    wd = iso_weekday()
    return (
        flights.where(F.col("date").isNotNull())
        .groupBy(wd.alias("weekday"))
        .agg(
            _count().alias("flights"),
            count_where(F.col("cancelled") == 1).alias("__cancelled"),
            F.avg("departure_delay").alias("avg_departure_delay"),
            count_where(F.col("day_of_week").isNotNull() & (F.col("day_of_week") != wd)).alias("weekday_mismatches"),
        )
        .select("weekday", "flights", percent("__cancelled", "flights").alias("cancel_pct"), "avg_departure_delay",
                "weekday_mismatches")
    )


def aircraft_daily_utilization(flights: DataFrame) -> DataFrame:
    """Per aircraft and day: legs, legs flown, miles flown, carriers and the span of departure hours."""
    flown = F.col("cancelled") == 0
    return (
        flights.where(F.col("tail_number").isNotNull() & F.col("date").isNotNull())
        .groupBy("tail_number", "date")
        .agg(
            _count().alias("legs"),
            count_where(flown).alias("flown_legs"),
            F.coalesce(F.sum(F.when(flown, F.col("distance"))), F.lit(0.0)).alias("total_distance"),
            F.count_distinct("airline").alias("airlines"),
            F.min("departure_hour").alias("first_departure_hour"),
            F.max("departure_hour").alias("last_departure_hour"),
        )
    )


ROTATION_ORDER = ["departure_hour", "flight_number", "origin_airport", "destination_airport", "ingested_at"]


def aircraft_rotation_checks(flights: DataFrame) -> DataFrame:
    """Per aircraft and day of flown legs: legs, breaks in the route chain and the longest late-aircraft run.

    One window pass, partitioned by aircraft and day, numbers the legs, looks
    one leg back for the chain check and tracks the last leg without a
    late-aircraft delay; the aggregate that follows reuses that partitioning,
    so no second shuffle is needed.
    """
    legs = flights.where(
        F.col("tail_number").isNotNull() & F.col("date").isNotNull() & (F.col("cancelled") == 0)
    )
    order_cols = ROTATION_ORDER + [c for c in FLIGHT_COLUMNS if c not in ROTATION_ORDER]
    w = Window.partitionBy("tail_number", "date").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    late = F.coalesce(F.col("late_aircraft_delay") > 0, F.lit(False))
    numbered = legs.select(
        "tail_number",
        "date",
        F.row_number().over(w).alias("__rn"),
        F.lag("destination_airport").over(w).alias("__prev_dest"),
        F.col("origin_airport").alias("__origin"),
        late.alias("__late"),
    )
    w_run = (
        Window.partitionBy("tail_number", "date")
        .orderBy("__rn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seq = numbered.withColumn("__last_on_time", F.max(F.when(~F.col("__late"), F.col("__rn"))).over(w_run))
    is_break = (F.col("__rn") > 1) & F.coalesce(F.col("__origin") != F.col("__prev_dest"), F.lit(True))
    run_len = F.when(F.col("__late"), F.col("__rn") - F.coalesce(F.col("__last_on_time"), F.lit(0)))
    return seq.groupBy("tail_number", "date").agg(
        _count().alias("legs"),
        count_where(is_break).alias("breaks"),
        F.coalesce(F.max(run_len), F.lit(0)).cast("long").alias("longest_late_chain"),
    )


def single_coordinates(airports: DataFrame) -> DataFrame:
    """Codes listed exactly once in the airport lookup and having both coordinates."""
    return (
        airports.groupBy("iata_code")
        .agg(_count().alias("__n"), F.first("latitude").alias("lat"), F.first("longitude").alias("lon"))
        .where((F.col("__n") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("iata_code", "lat", "lon")
    )


def great_circle_distance_audit(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per route: most reported distance against the haversine distance between the airports' coordinates."""
    routed = flights.where(
        F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull() & F.col("distance").isNotNull()
    )
    per_value = routed.groupBy("origin_airport", "destination_airport", "distance").agg(_count().alias("__n"))
    # The most frequent value wins; among equally frequent values the smaller distance.
    per_route = per_value.groupBy("origin_airport", "destination_airport").agg(
        F.sum("__n").alias("flights"),
        F.max(F.struct(F.col("__n"), (-F.col("distance")).alias("neg"))).alias("__best"),
    )
    coords = single_coordinates(airports)
    o = coords.select(F.col("iata_code").alias("__o"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    d = coords.select(F.col("iata_code").alias("__d"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    joined = per_route.join(o, per_route["origin_airport"] == o["__o"]).join(
        d, per_route["destination_airport"] == d["__d"]
    )
    gc = haversine_miles("lat1", "lon1", "lat2", "lon2")
    reported = -F.col("__best.neg")
    return joined.select(
        "origin_airport",
        "destination_airport",
        "flights",
        reported.alias("reported_distance"),
        gc.alias("great_circle_miles"),
    ).withColumn(
        "deviation_pct",
        F.try_divide(F.col("reported_distance") - F.col("great_circle_miles"), F.col("great_circle_miles")) * F.lit(100.0),
    )


def route_distance_conflicts(flights: DataFrame) -> DataFrame:
    """Routes whose flights report more than one distance value."""
    per_value = (
        flights.where(
            F.col("origin_airport").isNotNull()
            & F.col("destination_airport").isNotNull()
            & F.col("distance").isNotNull()
        )
        .groupBy("origin_airport", "destination_airport", "distance")
        .agg(_count().alias("__n"))
    )
    return (
        per_value.groupBy("origin_airport", "destination_airport")
        .agg(
            _count().alias("distinct_distances"),
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
            F.sum("__n").alias("flights"),
        )
        .where(F.col("distinct_distances") > 1)
    )


def route_symmetry(flights: DataFrame) -> DataFrame:
    """Per unordered airport pair: flights each way and the imbalance."""
    o, d = F.col("origin_airport"), F.col("destination_airport")
    pairs = flights.where(o.isNotNull() & d.isNotNull() & (o != d)).select(
        F.least(o, d).alias("airport_a"), F.greatest(o, d).alias("airport_b"), o.alias("__o")
    )
    return (
        pairs.groupBy("airport_a", "airport_b")
        .agg(
            count_where(F.col("__o") == F.col("airport_a")).alias("flights_a_to_b"),
            count_where(F.col("__o") == F.col("airport_b")).alias("flights_b_to_a"),
        )
        .withColumn("imbalance", F.col("flights_a_to_b") - F.col("flights_b_to_a"))
    )


def flight_count_rollup(flights: DataFrame) -> DataFrame:
    """Counts per carrier and origin, per carrier and in total, with the subtotal level of each row."""
    return (
        flights.rollup("airline", "origin_airport")
        .agg(
            (F.grouping("airline") + F.grouping("origin_airport")).cast("int").alias("grouping_level"),
            _count().alias("flights"),
            count_where(F.col("cancelled") == 1).alias("cancelled"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
        )
        .select("grouping_level", "airline", "origin_airport", "flights", "cancelled", "avg_arrival_delay")
    )


def top_routes_by_volume(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest directed routes with their mean arrival delay."""
    counts = (
        flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
        .groupBy("origin_airport", "destination_airport")
        .agg(_count().alias("flights"), F.avg("arrival_delay").alias("avg_arrival_delay"))
    )
    return top_k(counts, [F.col("flights").desc(), *asc_last("origin_airport", "destination_airport")], k)


def monthly_traffic_yoy(flights: DataFrame, base_year: int = 2024, year: int = 2025) -> DataFrame:
    """Per carrier and calendar month: flights in ``base_year`` and ``year`` and the relative change."""
    y = F.year("date")
    return (
        # The range on the stored column reaches the Parquet scan; the years between the two are dropped after it.
        flights.where(F.col("date").between(f"{min(base_year, year)}-01-01", f"{max(base_year, year)}-12-31"))
        .where(y.isin(base_year, year))
        .groupBy("airline", F.month("date").cast("int").alias("month"))
        .agg(
            count_where(y == base_year).alias(f"flights_{base_year}"),
            count_where(y == year).alias(f"flights_{year}"),
        )
        .withColumn(
            "change_pct",
            percent(F.col(f"flights_{year}") - F.col(f"flights_{base_year}"), F.col(f"flights_{base_year}")),
        )
    )


def late_arrival_report(flights: DataFrame, late_days: int = LATE_DELIVERY_DAYS) -> DataFrame:
    """Per flight month: records, records delivered more than ``late_days`` days after the flight, and the maximum."""
    days_late = F.datediff(utc_date("ingested_at"), F.col("date"))
    return (
        flights.where(F.col("date").isNotNull())
        .groupBy(flight_month().alias("flight_month"))
        .agg(
            _count().alias("rows"),
            count_where(days_late > late_days).alias("late_rows"),
            F.max(days_late).cast("int").alias("max_days_late"),
        )
        .select("flight_month", "rows", "late_rows", percent("late_rows", "rows").alias("late_pct"), "max_days_late")
        .orderBy("flight_month")
    )


def airline_scorecard(flights: DataFrame, airlines: DataFrame, speed_mph: float = FLIGHT_SPEED_MPH) -> DataFrame:
    """One row per listed carrier: name, volume, mean midpoint delay, cancellation rate and flying hours."""
    both = F.col("departure_delay").isNotNull() & F.col("arrival_delay").isNotNull()
    stats = flights.groupBy(F.col("airline").alias("__code")).agg(
        _count().alias("__flights"),
        F.avg(F.when(both, delay_midpoint())).alias("avg_delay"),
        count_where(F.col("cancelled") == 1).alias("__cancelled"),
        F.sum("distance").alias("__miles"),
    )
    joined = airlines.join(stats, airlines["iata_code"] == stats["__code"], "left")
    flights_n = F.coalesce(F.col("__flights"), F.lit(0)).cast("long")
    return joined.select(
        "iata_code",
        "airline_name",
        flights_n.alias("flights"),
        "avg_delay",
        percent(F.col("__cancelled"), F.col("__flights")).alias("cancel_pct"),
        F.coalesce(F.round(F.col("__miles") / F.lit(speed_mph), 2), F.lit(0.0)).alias("flight_time_hours"),
    )


def airport_scorecard(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per listed airport: departures, arrivals, cancellation rate, departure delay and busiest carrier."""
    ends = flights.select(
        "airline",
        "cancelled",
        "departure_delay",
        F.inline(
            F.array(
                F.struct(F.col("origin_airport").alias("__code"), F.lit(True).alias("__dep")),
                F.struct(F.col("destination_airport").alias("__code"), F.lit(False).alias("__dep")),
            )
        ),
    ).where(F.col("__code").isNotNull())
    dep = F.col("__dep")
    stats = ends.groupBy("__code").agg(
        count_where(dep).alias("__departures"),
        count_where(~dep).alias("__arrivals"),
        count_where(dep & (F.col("cancelled") == 1)).alias("__cancelled"),
        F.avg(F.when(dep, F.col("departure_delay"))).alias("avg_departure_delay"),
    )
    carriers = (
        flights.where(F.col("origin_airport").isNotNull() & F.col("airline").isNotNull())
        .groupBy("origin_airport", "airline")
        .agg(_count().alias("__n"))
        .groupBy(F.col("origin_airport").alias("__top_code"))
        .agg(F.min(F.struct((-F.col("__n")).alias("neg"), F.col("airline").alias("airline"))).alias("__top"))
    )
    joined = airports.join(stats, airports["iata_code"] == stats["__code"], "left").join(
        carriers, airports["iata_code"] == carriers["__top_code"], "left"
    )
    deps = F.coalesce(F.col("__departures"), F.lit(0)).cast("long")
    return joined.select(
        "iata_code",
        "airport_name",
        "city",
        deps.alias("departures"),
        F.coalesce(F.col("__arrivals"), F.lit(0)).cast("long").alias("arrivals"),
        percent(F.col("__cancelled"), F.col("__departures")).alias("cancel_pct"),
        "avg_departure_delay",
        F.col("__top.airline").alias("top_airline"),
    )
