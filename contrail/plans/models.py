"""Learned and statistical models over the flight history: cancellation risk, arrival delay,
airport delay clusters and a daily departures forecast.

Models use Spark ML pipelines, which fit with distributed aggregates
(tree aggregation of gradients, per-cluster sums), so training scales with the
cluster rather than with one machine.  Features use only what is known at
the time the prediction is needed.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import count_where
from contrail.plans.serving import current_flights

TRAIN_END = datetime.date(2025, 9, 30)
SCORE_START = datetime.date(2025, 10, 1)
SCORE_END = datetime.date(2025, 12, 31)

#: Training rows that one task holds, as vectors, through all iterations.
TASK_ROWS = 500_000

# Categorical schedule features known before departure.
SCHEDULE_CATEGORIES = ["airline", "origin_airport", "destination_airport", "__hour", "__weekday", "__month"]


def _schedule_features(df: DataFrame) -> DataFrame:
    """Schedule columns as model inputs: categories as text (NULL kept as its own level), distance imputed."""
    return df.withColumns(
        {
            "__hour": F.coalesce(F.col("departure_hour").cast("string"), F.lit("none")),
            "__weekday": F.coalesce(F.col("day_of_week").cast("string"), F.lit("none")),
            "__month": F.coalesce(F.month("date").cast("string"), F.lit("none")),
            "__distance": F.coalesce(F.col("distance"), F.lit(0.0)),
            "__no_distance": F.col("distance").isNull().cast("double"),
            "airline": F.coalesce(F.col("airline"), F.lit("none")),
            "origin_airport": F.coalesce(F.col("origin_airport"), F.lit("none")),
            "destination_airport": F.coalesce(F.col("destination_airport"), F.lit("none")),
        }
    )


def _encoding_stages(numeric: list[str]) -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in SCHEDULE_CATEGORIES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in SCHEDULE_CATEGORIES],
        outputCols=[f"{c}__vec" for c in SCHEDULE_CATEGORIES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}__vec" for c in SCHEDULE_CATEGORIES] + numeric, outputCol="features")
    return [*indexers, encoder, assembler]


def _in_period(start: datetime.date | None, end: datetime.date) -> F.Column:
    cond = F.col("date") <= F.lit(end)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    return cond


def _dealt(train: DataFrame) -> DataFrame:
    """The training columns dealt evenly over tasks.

    An iterative fit keeps its rows as vectors, many times larger than in a compressed file, whose rows would all stay in one task.
    """
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, train.count() // TASK_ROWS + 1)
    columns = [*SCHEDULE_CATEGORIES, "__distance", "__no_distance", "label"]
    return train.select(*columns, "date", "flight_number").repartition(tasks, "date", "flight_number", "airline", "origin_airport")


def cancellation_risk(flights: DataFrame) -> DataFrame:
    """p_cancel for every flight of the scoring quarter, from a logistic model of the schedule."""
    labelled = flights.where(F.col("cancelled").isin(0, 1) & F.col("date").isNotNull()).select(
        F.col("airline").alias("__airline_raw"), F.col("origin_airport").alias("__origin_raw"), "*"
    )
    train = _schedule_features(labelled.where(_in_period(None, TRAIN_END))).withColumn(
        "label", F.col("cancelled").cast("double")
    )
    score = _schedule_features(labelled.where(_in_period(SCORE_START, SCORE_END)))
    encoding = Pipeline(stages=_encoding_stages(["__distance", "__no_distance"])).fit(train)
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    model = regression.fit(encoding.transform(_dealt(train)))
    scored = model.transform(encoding.transform(score))
    return scored.select(
        "date",
        F.col("__airline_raw").alias("airline"),
        "flight_number",
        F.col("__origin_raw").alias("origin_airport"),
        "ingested_at",
        vector_to_array(F.col("probability"))[1].alias("p_cancel"),
    )


def arrival_delay_prediction(flights: DataFrame) -> DataFrame:
    """predicted_arrival_delay for every measured flight of the scoring quarter, from a linear model."""
    measured = flights.where(
        F.col("departure_delay").isNotNull() & F.col("arrival_delay").isNotNull() & F.col("date").isNotNull()
    )
    originals = measured.select(
        F.col("airline").alias("__airline_raw"), F.col("origin_airport").alias("__origin_raw"), "*"
    )
    train = _schedule_features(originals.where(_in_period(None, TRAIN_END))).withColumn("label", F.col("arrival_delay"))
    score = _schedule_features(originals.where(_in_period(SCORE_START, SCORE_END)))
    model = Pipeline(
        stages=[
            *_encoding_stages(["departure_delay", "__distance", "__no_distance"]),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
        ]
    ).fit(train)
    return model.transform(score).select(
        "date",
        F.col("__airline_raw").alias("airline"),
        "flight_number",
        F.col("__origin_raw").alias("origin_airport"),
        "ingested_at",
        "arrival_delay",
        F.col("prediction").alias("predicted_arrival_delay"),
    )


def airport_delay_profiles(flights: DataFrame) -> DataFrame:
    """Per origin airport: departures, mean delays and cancellation percentage."""
    return (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport")
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.avg("departure_delay").alias("avg_departure_delay"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
            (count_where(F.col("cancelled") == 1) / F.count(F.lit(1)) * 100).alias("cancel_pct"),
        )
    )


def airport_delay_clusters(flights: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Airports grouped by k-means over standardized delay, cancellation and volume profiles."""
    profiles = airport_delay_profiles(flights).withColumns(
        {
            "__dep": F.coalesce(F.col("avg_departure_delay"), F.lit(0.0)),
            "__arr": F.coalesce(F.col("avg_arrival_delay"), F.lit(0.0)),
            "__log_volume": F.log1p(F.col("departures").cast("double")),
        }
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["__dep", "__arr", "cancel_pct", "__log_volume"], outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "origin_airport",
        F.col("cluster").cast("int").alias("cluster"),
        "departures",
        "avg_departure_delay",
        "avg_arrival_delay",
        "cancel_pct",
    )


def daily_departures_forecast(flights: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Departures per origin for each of the next ``horizon_days`` days after the last flight date.

    A seasonal mean over the whole history: the forecast for a day is the airport's
    mean departures on the same weekday over all weeks since the first flight date,
    days without flights counting as zero.  A departure is the current version of a
    flight that was not cancelled; repeats and older versions do not count.
    """
    flown = current_flights(flights).where(
        F.col("origin_airport").isNotNull() & F.col("date").isNotNull() & (F.coalesce("cancelled", F.lit(0)) == 0)
    )
    first, last = flights.agg(F.min("date"), F.max("date")).first()
    if last is None:
        return flights.sparkSession.createDataFrame(
            [], "origin_airport string, date date, weekday int, forecast_departures double, history_weeks int"
        )
    weeks = (last - first).days // 7 + 1
    by_weekday = flown.groupBy("origin_airport", F.dayofweek("date").alias("__dow")).agg(
        (F.count(F.lit(1)) / F.lit(float(weeks))).alias("forecast_departures")
    )
    ahead = F.sequence(F.lit(last + datetime.timedelta(days=1)), F.lit(last + datetime.timedelta(days=horizon_days)))
    days = (
        flights.where(F.col("origin_airport").isNotNull())
        .select("origin_airport")
        .distinct()
        .select("origin_airport", F.explode(ahead).alias("date"))
        .withColumn("__dow", F.dayofweek("date"))
    )
    return days.join(by_weekday, ["origin_airport", "__dow"], "left").select(
        "origin_airport",
        "date",
        (F.weekday("date") + 1).cast("int").alias("weekday"),
        F.coalesce(F.col("forecast_departures"), F.lit(0.0)).alias("forecast_departures"),
        F.lit(weeks).alias("history_weeks"),
    )
