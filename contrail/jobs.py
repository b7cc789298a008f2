"""Runnable jobs: each reads the tables it needs from a data folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per name (``flights.parquet``, ``airlines.parquet``, ``airports.parquet``,
``flight_files.parquet``, ``loaded_flights.parquet``).  Results are lazy
DataFrames; jobs that must publish a table write it under the session's
warehouse folder (see :mod:`contrail.session`) and return what they wrote.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import quality
from contrail.plans import (
    analysis_run,
    analytics,
    audit,
    clean_mart,
    delay_analysis,
    enrichment,
    estimates,
    landed_report,
    models,
    monthly_figures,
    network,
    reports,
    serving,
)
from contrail.session import read_table, resumable_dir, run_dir
from contrail.schemas import FLIGHT_SCHEMA
from contrail.sources import landing, staging
from contrail.streaming import flight_stream

#: The days that flight deliveries cover.
FIRST_DAY, LAST_DAY = datetime.date(2024, 1, 1), datetime.date(2025, 12, 31)
#: Monthly figures were first published from the records that had arrived by then.
FIRST_FIGURES = datetime.datetime(2025, 7, 1, tzinfo=datetime.timezone.utc)
#: The month whose flights were loaded with airport numbers in place of codes.
RELOADED_MONTH = datetime.date(2024, 10, 1)

FLIGHT_PREVIEW_ORDER = [
    "ingested_at",
    "date",
    "airline",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "departure_hour",
]


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def _airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airlines")


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def _serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_flights")


# ---------------------------------------------------------------- inspection


def flight_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the flight table, repeats, versions and empty rows included."""
    return quality.row_count(_flights(spark, data_dir))


def serving_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the serving table, as checked after each load."""
    return quality.row_count(_serving(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the flight table with types and nullability, to check against the data dictionary."""
    return quality.schema_report(spark, _flights(spark, data_dir))


def flights_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five flight rows in a fixed total order."""
    return quality.preview(_flights(spark, data_dir), FLIGHT_PREVIEW_ORDER, n=5)


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows with at least one fact value."""
    return quality.drop_empty_rows(_flights(spark, data_dir))


def verify_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, non-empty and empty rows, and NULLs in date, carrier, origin and destination, in one pass."""
    return quality.empty_row_audit(
        _flights(spark, data_dir), null_columns=["date", "airline", "origin_airport", "destination_airport"]
    )


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of the flight table, in one pass."""
    return quality.null_counts(_flights(spark, data_dir))


# ---------------------------------------------------------------- reports


def top_delayed_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five carriers with the highest mean midpoint delay, named."""
    return reports.top_delayed_airlines(_flights(spark, data_dir), _airlines(spark, data_dir), k=5)


def top_cancellation_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty origin airports with the highest cancellation share, named."""
    return reports.top_cancellation_airports(_flights(spark, data_dir), _airports(spark, data_dir), k=20)


def airport_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation share of every origin airport, named."""
    return reports.top_cancellation_airports(_flights(spark, data_dir), _airports(spark, data_dir), k=None)


def delays_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delays by time-of-day band."""
    return reports.delays_by_time_of_day(_flights(spark, data_dir))


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight row with a long-haul flag and a day part."""
    return enrichment.enrich_flights(_flights(spark, data_dir))


def enriched_flights_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight's derived columns beside the values they come from."""
    return enrichment.enriched_projection(enrichment.enrich_flights(_flights(spark, data_dir)))


def long_haul_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that are long-haul and rows that are not."""
    return reports.long_haul_counts(_flights(spark, data_dir))


def day_part_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per departure day part."""
    return reports.day_part_counts(_flights(spark, data_dir))


def busiest_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five carriers with most serving rows and their mean departure delay."""
    return reports.busiest_airlines(_serving(spark, data_dir))


def top_cancel_pct_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten serving-table origins with the highest rounded cancellation percentage."""
    return reports.top_cancel_pct_rounded(_serving(spark, data_dir))


def airline_flight_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flying-time report as SQL text over the serving table read back from its store."""
    return reports.airline_flight_time_sql(spark, _serving(spark, data_dir))


def airline_flight_time_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flying-time report with carrier names."""
    return reports.airline_flight_time_named(_serving(spark, data_dir), _airlines(spark, data_dir))


# ---------------------------------------------------------------- analytics


def airline_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, cancellations, diversions, on-time rate and arrival delay per carrier."""
    return analytics.airline_monthly_performance(_flights(spark, data_dir))


def airline_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked within each month by on-time arrival rate."""
    return analytics.airline_monthly_rank(_flights(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, cancellations, delays and reported distances per directed route."""
    return analytics.route_performance(_flights(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's delay minutes split over the five causes."""
    return analytics.delay_cause_breakdown(_flights(spark, data_dir))


def cancellation_reason_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's cancellations by reason code."""
    return analytics.cancellation_reason_pivot(_flights(spark, data_dir))


def daily_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per airport and day."""
    return analytics.daily_airport_traffic(_flights(spark, data_dir))


def hourly_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each origin's departures spread over the hours of the day."""
    return analytics.hourly_departure_profile(_flights(spark, data_dir))


def airline_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and trailing seven-day arrival delay per carrier."""
    return analytics.airline_rolling_delay(_flights(spark, data_dir))


def airport_carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier shares of departures and concentration per origin airport."""
    return analytics.airport_carrier_share(_flights(spark, data_dir))


def distance_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations and arrival delays per distance band."""
    return analytics.distance_band_performance(_flights(spark, data_dir))


def departure_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's departure delays in fifteen-minute buckets."""
    return analytics.departure_delay_histogram(_flights(spark, data_dir))


def weekday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, cancellations and delays per weekday, with stored weekdays that disagree with the date."""
    return analytics.weekday_performance(_flights(spark, data_dir))


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, miles and departure-hour span per aircraft and day."""
    return analytics.aircraft_daily_utilization(_flights(spark, data_dir))


def aircraft_rotation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-chain breaks and longest late-aircraft run per aircraft and day."""
    return analytics.aircraft_rotation_checks(_flights(spark, data_dir))


def great_circle_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported route distances against great-circle distances."""
    return analytics.great_circle_distance_audit(_flights(spark, data_dir), _airports(spark, data_dir))


def route_distance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes reported with more than one distance."""
    return analytics.route_distance_conflicts(_flights(spark, data_dir))


def route_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights in both directions of every airport pair."""
    return analytics.route_symmetry(_flights(spark, data_dir))


def flight_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight counts per carrier and origin with carrier subtotals and a grand total."""
    return analytics.flight_count_rollup(_flights(spark, data_dir))


def top_routes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest directed routes."""
    return analytics.top_routes_by_volume(_flights(spark, data_dir))


def monthly_traffic_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's monthly flights in 2024 against 2025."""
    return analytics.monthly_traffic_yoy(_flights(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delivered flight records per flight month."""
    return analytics.late_arrival_report(_flights(spark, data_dir))


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed carrier with volume, delay, cancellations and flying hours."""
    return analytics.airline_scorecard(_flights(spark, data_dir), _airlines(spark, data_dir))


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed airport with traffic, cancellations, delay and busiest carrier."""
    return analytics.airport_scorecard(_flights(spark, data_dir), _airports(spark, data_dir))


# ---------------------------------------------------------------- audits


def flight_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each of the ten consistency rules."""
    return audit.flight_consistency_audit(_flights(spark, data_dir))


def quarantine_invalid_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows tagged with their first broken rule, written as a clean and a quarantine table."""
    tagged = audit.tag_invalid_flights(_flights(spark, data_dir))
    clean, quarantined = audit.write_quarantine(spark, tagged, run_dir(spark, "quarantine_invalid_flights"))
    return clean.unionByName(quarantined)


def lookup_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes listed more than once in the carrier or airport lookup."""
    return audit.lookup_duplicate_codes(_airlines(spark, data_dir), _airports(spark, data_dir))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier and airport codes of flights that the lookups do not know."""
    return audit.orphan_codes(_flights(spark, data_dir), _airlines(spark, data_dir), _airports(spark, data_dir))


def serving_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that would break the serving table's limits and id rules."""
    return audit.serving_contract_check(_flights(spark, data_dir), _serving(spark, data_dir))


# ---------------------------------------------------------------- serving table


def _open_store(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    store = resumable_dir(spark, job) + "/serving"
    return store, serving.open_serving_store(spark, store, f"{data_dir.rstrip('/')}/loaded_flights.parquet")


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per flight, written as a table and read back."""
    path = run_dir(spark, "current_flights")
    serving.current_flights(_flights(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a bounded extract of 10,000 enriched, conformed rows with continuing ids; return them."""
    store, table = _open_store(spark, data_dir, "load_serving_table")
    previous_max = serving.max_id(table)
    rows = serving.rows_to_load(_flights(spark, data_dir), table)
    serving.append_to_serving(spark, store, rows)
    after = serving.read_serving(spark, store)
    after.agg(F.count(F.lit(1))).first()  # the row count checked after each load
    return after.where(F.col("id") > previous_max)


def load_new_flights_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only flights the serving table does not hold yet; return the appended rows."""
    store, table = _open_store(spark, data_dir, "load_new_flights_once")
    previous_max = serving.max_id(table)
    serving.append_to_serving(spark, store, serving.new_flights(_flights(spark, data_dir), table))
    return serving.read_serving(spark, store).where(F.col("id") > previous_max)


def merge_flights_into_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current version of every flight; the merged table is written as one new version."""
    store, table = _open_store(spark, data_dir, "merge_flights_into_serving")
    merged = serving.merge_into_serving(_flights(spark, data_dir), table)
    serving.replace_serving(spark, store, merged)
    return serving.read_serving(spark, store)


def write_clustered_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the serving table laid out for data skipping, read back."""
    path = run_dir(spark, "write_clustered_serving")
    serving.write_clustered(_serving(spark, data_dir), path)
    return serving.read_clustered(spark, path)


def serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that are missing, outdated, unexpected or repeated in the serving table."""
    return serving.reconcile_serving(_flights(spark, data_dir), _serving(spark, data_dir))


# ---------------------------------------------------------------- clean flights


def _written(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return spark.read.parquet(path)


def _repaired(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    flights = _flights(spark, data_dir)
    mapping = clean_mart.airport_code_mapping(flights, _airports(spark, data_dir))
    return clean_mart.repair_airport_codes(flights, _written(spark, mapping, f"{folder}/airport_code_mapping"))


def repair_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight row with five-digit airport numbers replaced by listed codes; the mapping is kept as a table."""
    return _repaired(spark, data_dir, run_dir(spark, "repair_airport_codes"))


def route_on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's monthly on-time arrival rate against the same month a year earlier."""
    return clean_mart.route_on_time_trend(_repaired(spark, data_dir, run_dir(spark, "route_on_time_trend")))


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every flight, written as a table and read back."""
    history = clean_mart.flight_version_history(_flights(spark, data_dir))
    return _written(spark, history, run_dir(spark, "flight_version_history"))


def clean_flight_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean, named row per current flight, written as a table and read back."""
    folder = run_dir(spark, "clean_flight_mart")
    repaired = _repaired(spark, data_dir, folder)
    mart = clean_mart.clean_flight_mart(repaired, _airlines(spark, data_dir), _airports(spark, data_dir))
    return _written(spark, mart, f"{folder}/flights")


def reload_serving_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table after its rows of October 2024 were replaced by that month's clean flights."""
    store, _ = _open_store(spark, data_dir, "reload_serving_month")
    clean = clean_mart.clean_flights(_repaired(spark, data_dir, run_dir(spark, "reload_serving_month")))
    serving.reload_month(spark, store, clean, RELOADED_MONTH)
    return serving.read_serving(spark, store)


def airline_delay_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's mean delay against other carriers at the same airports and times of day."""
    clean = clean_mart.clean_flights(_repaired(spark, data_dir, run_dir(spark, "airline_delay_like_for_like")))
    return delay_analysis.airline_delay_like_for_like(clean, _airlines(spark, data_dir))


def trace_late_aircraft_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-aircraft delay by the airport where each chain of held-up legs began."""
    clean = clean_mart.clean_flights(_repaired(spark, data_dir, run_dir(spark, "trace_late_aircraft_delays")))
    return delay_analysis.trace_late_aircraft_delays(clean)


# ---------------------------------------------------------------- deliveries


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights received per carrier and day of 2024 and 2025 against the usual number."""
    return delay_analysis.delivery_completeness(_flights(spark, data_dir), FIRST_DAY, LAST_DAY)


def refresh_monthly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers' monthly figures after a run over later records, beside those published from the earlier ones."""
    store, flights = resumable_dir(spark, "refresh_monthly_figures"), _flights(spark, data_dir)
    monthly_figures.refresh_figures(spark, store, flights, before=FIRST_FIGURES)
    monthly_figures.refresh_figures(spark, store, flights)
    return monthly_figures.compare_with_previous(spark, store)


# ---------------------------------------------------------------- estimates


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated departure delay quantiles per origin."""
    return estimates.approx_delay_quantiles(_flights(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per carrier."""
    return estimates.approx_distinct_aircraft(_flights(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routes per carrier."""
    return estimates.approx_distinct_routes(_flights(spark, data_dir))


def stratified_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample of flight rows within each carrier."""
    return estimates.stratified_flight_sample(_flights(spark, data_dir))


# ---------------------------------------------------------------- landed files


def ingest_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every landed flight file as typed rows; rejects are set apart and the row counts kept in the manifest."""
    stage = resumable_dir(spark, "flight_stage")
    staging.ingest_batch(spark, read_table(spark, data_dir, "flight_files"), stage)
    return staging.staged_rows(spark, stage)


def flight_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of landed files whose field count differs from their header's, from the quarantine table."""
    stage = resumable_dir(spark, "flight_stage")
    staging.ingest_batch(spark, read_table(spark, data_dir, "flight_files"), stage)
    return staging.staged_rejects(spark, stage)


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding and header differences of every landed file."""
    return landing.schema_drift(read_table(spark, data_dir, "flight_files"))


# ---------------------------------------------------------------- route network


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the route network, direction ignored."""
    return network.airport_components(_flights(spark, data_dir))


def hub_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least flown legs from the busiest hub to every airport."""
    return network.hub_hop_distance(_flights(spark, data_dir))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport importance in the traffic-weighted route network."""
    return network.airport_pagerank(_flights(spark, data_dir))


def two_leg_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports reachable nonstop and with one connection, per origin."""
    return network.two_leg_reach(_flights(spark, data_dir))


# ---------------------------------------------------------------- streams


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # The table may be one file or a folder of part files.  Spark streams from a single file only if a pattern names it.
    return flight_stream.flight_stream(spark, f"{data_dir.rstrip('/')}/flights.parque[t]")


def stream_airline_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-carrier delay totals kept from the stream of flight records."""
    base = resumable_dir(spark, "stream_airline_delay_totals")
    flight_stream.publish_airline_delay_totals(_stream(spark, data_dir), f"{base}/checkpoint", f"{base}/totals")
    return spark.read.parquet(f"{base}/totals")


def stream_dedupe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight records appended to a sink table from the stream."""
    base = resumable_dir(spark, "stream_dedupe_flights")
    flight_stream.write_distinct_records(_stream(spark, data_dir), f"{base}/checkpoint", f"{base}/distinct")
    return spark.read.schema(FLIGHT_SCHEMA).parquet(f"{base}/distinct")


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of arriving flight records."""
    base = resumable_dir(spark, "stream_arrival_windows")
    flight_stream.write_arrival_windows(_stream(spark, data_dir), f"{base}/checkpoint", f"{base}/windows")
    return spark.read.parquet(f"{base}/windows")


def stream_daily_delay_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delays per origin airport, each day closed after the watermark passes it."""
    base = resumable_dir(spark, "stream_daily_delay_watermark")
    flight_stream.write_daily_airport_delays(_stream(spark, data_dir), f"{base}/checkpoint", f"{base}/daily")
    return spark.read.parquet(f"{base}/daily")


def stream_serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table kept current by upserting each batch of the stream."""
    base = resumable_dir(spark, "stream_serving_upsert")
    store = f"{base}/serving"
    serving.open_serving_store(spark, store, f"{data_dir.rstrip('/')}/loaded_flights.parquet")
    flight_stream.upsert_serving_from_stream(_stream(spark, data_dir), f"{base}/checkpoint", store)
    return serving.read_serving(spark, store)


# ---------------------------------------------------------------- models


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation probability of each flight in the last quarter of 2025, learned from earlier flights."""
    return models.cancellation_risk(_flights(spark, data_dir))


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrival delay of each measured flight in the last quarter of 2025."""
    return models.arrival_delay_prediction(_flights(spark, data_dir))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports clustered by delay, cancellation and volume profile."""
    return models.airport_delay_clusters(_repaired(spark, data_dir, run_dir(spark, "airport_delay_clusters")))


def daily_departures_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures per airport for the four weeks after the history."""
    return models.daily_departures_forecast(_repaired(spark, data_dir, run_dir(spark, "daily_departures_forecast")))


# ---------------------------------------------------------------- whole run


def flight_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job in one call; returns each step's row count and the contents of its report."""
    return analysis_run.run_flight_analysis(
        spark,
        read_table(spark, data_dir, "flight_files"),
        _flights(spark, data_dir),
        _airlines(spark, data_dir),
        _airports(spark, data_dir),
        f"{data_dir.rstrip('/')}/loaded_flights.parquet",
        run_dir(spark, "flight_analysis_run"),
    )


def landed_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports on the landed files alone, from one staged table, with a serving table of their own."""
    files = read_table(spark, data_dir, "flight_files")
    return landed_report.report_landed_files(spark, files, resumable_dir(spark, "landed_files_report"))
