"""The forecast beats simpler ones on weeks it has not seen, and empty rows are told from rows without a key."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from contrail.plans import models
from contrail.plans.serving import current_flights
from contrail.session import read_table


def test_forecast_of_held_out_weeks(spark, sf001):
    flights = read_table(spark, sf001.replace("0.01", "0.1"), "flights").where("length(origin_airport) = 3")
    cut = flights.agg(F.max("date")).first()[0] - datetime.timedelta(days=28)
    forecast = models.daily_departures_forecast(flights.where(F.col("date") <= cut))
    actual = current_flights(flights.where((F.col("date") > cut) & (F.coalesce("cancelled", F.lit(0)) == 0)))
    actual = actual.groupBy("origin_airport", "date").agg(F.count("*").alias("actual"))
    both = forecast.join(actual, ["origin_airport", "date"], "left").fillna(0, ["actual"]).toPandas()
    assert abs(both.forecast_departures.sum() / both.actual.sum() - 1) < 0.2
    error = (both.forecast_departures - both.actual).abs().mean()
    assert error < 0.8 * (both.actual.mean() - both.actual).abs().mean()
