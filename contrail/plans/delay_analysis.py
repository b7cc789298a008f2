"""Where delays come from: carriers against their peers, late aircraft traced to their source, and gaps in deliveries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import delay_midpoint
from contrail.plans.clean_mart import carrier_names, with_clean_carriers
from contrail.plans.serving import current_flights


def airline_delay_like_for_like(clean: DataFrame, airlines: DataFrame) -> DataFrame:
    """Each carrier's mean delay against that of other carriers at the same airports and times of day.

    ``clean`` has one row per flight.  Flights are first reduced to one row per
    carrier, airport and day part; the peers' totals are sums over the other carriers of that
    place and time, a window of as many rows as carriers fly there.  Flights
    without peers count in ``flights`` only.
    """
    cells = (
        clean.where("departure_delay is not null and arrival_delay is not null")
        .groupBy("airline", "origin_airport", "day_part")
        .agg(F.count("*").alias("n"), F.sum(delay_midpoint()).alias("minutes"))
    )
    in_cell = Window.partitionBy("origin_airport", "day_part").orderBy("airline")
    before = in_cell.rowsBetween(Window.unboundedPreceding, -1)
    after = in_cell.rowsBetween(1, Window.unboundedFollowing)
    others = {
        f"peer_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0)) for c in ("n", "minutes")
    }
    compared = F.col("peer_n") > 0
    totals = (
        cells.withColumns(others)
        .groupBy("airline")
        .agg(
            F.sum("n").alias("flights"),
            F.coalesce(F.sum(F.when(compared, F.col("n"))), F.lit(0)).alias("compared_flights"),
            F.sum(F.when(compared, F.col("minutes"))).alias("minutes"),
            F.sum(F.when(compared, F.col("n") * F.col("peer_minutes") / F.col("peer_n"))).alias("expected"),
        )
    )
    return (
        totals.join(carrier_names(airlines), "airline", "left")
        .withColumns(
            {
                "avg_delay": F.try_divide("minutes", "compared_flights"),
                "expected_delay": F.try_divide("expected", "compared_flights"),
            }
        )
        .withColumn("excess_delay", F.col("avg_delay") - F.col("expected_delay"))
        .select("airline", "airline_name", "flights", "compared_flights", "avg_delay", "expected_delay", "excess_delay")
    )


def trace_late_aircraft_delays(clean: DataFrame) -> DataFrame:
    """Minutes of late-aircraft delay by the airport where each chain of held-up legs began.

    ``clean`` has one row per flight.  An aircraft's legs of a day are put in order.  A
    leg that is not held up starts a chain; a held-up one goes on with the chain before it if it leaves from where
    the aircraft landed.  Otherwise its source is unknown and counts under a NULL airport.
    """
    day = Window.partitionBy("tail_number", "date").orderBy(
        F.when(F.col("departure_hour") == 24, 0).otherwise(F.col("departure_hour")).asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("flight_number", "origin_airport", "airline")],
    )
    held_up = F.coalesce(F.col("late_aircraft_delay") > 0, F.lit(False))
    linked = F.coalesce(F.col("origin_airport") == F.col("landed"), F.lit(False))
    here = F.struct(F.col("origin_airport").alias("airport"), F.col("leg"))
    unknown = F.struct(F.lit(None).cast("string").alias("airport"), F.lit(None).cast("int").alias("leg"))
    legs = (
        clean.where("cancelled = 0 and tail_number is not null")
        .withColumns({"leg": F.row_number().over(day), "landed": F.lag("destination_airport").over(day)})
        .withColumn("start", F.when(~held_up, here).when(~linked, unknown))
        .withColumn("source", F.last("start", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # Grouped by aircraft and day first, which needs no further shuffle.
    sources = (
        legs.where(held_up)
        .groupBy("tail_number", "date", "source")
        .agg(F.count("*").alias("held_up_legs"), F.sum("late_aircraft_delay").alias("late_minutes"))
    )
    return sources.groupBy(F.col("source.airport").alias("source_airport")).agg(
        F.count("source.leg").alias("source_legs"),
        F.sum("held_up_legs").alias("held_up_legs"),
        F.sum("late_minutes").alias("late_minutes"),
    )


def delivery_completeness(flights: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Flights received per carrier and day against the usual number of that weekday in the four weeks before.

    Every carrier seen in the period has a row for every day of it.  Days before ``first`` do not count towards the usual number.
    """
    daily = (
        current_flights(with_clean_carriers(flights.where(F.col("date").between(first, last))))
        .groupBy("airline", "date")
        .agg(F.count("*").alias("received"))
    )
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")
    calendar = daily.select("airline").distinct().select("airline", days)
    by_day = Window.partitionBy("airline").orderBy("date")
    weeks_before = F.array_compact(F.array(*[F.lag("flights", 7 * week).over(by_day) for week in range(1, 5)]))
    total = F.aggregate("weeks", F.lit(0).cast("long"), lambda acc, n: acc + n)
    return (
        calendar.join(daily, ["airline", "date"], "left")
        .select("airline", "date", F.coalesce("received", F.lit(0)).cast("long").alias("flights"))
        .withColumn("weeks", weeks_before)
        .withColumn("usual_flights", F.try_divide(total, F.size("weeks")))
        .select("airline", "date", "flights", "usual_flights", F.try_divide(F.col("flights") * 100.0, "usual_flights").alias("completeness_pct"))
    )
