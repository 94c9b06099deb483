"""Jobs that profile service, coverage and data quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from railtrace.jobs.visits import eta_frame
from railtrace.operators import eta as eta_ops
from railtrace.operators import profiles, quality
from railtrace.operators import timetable as timetable_ops
from railtrace.operators import visits as visit_ops
from railtrace.session import prepare, storage_root
from railtrace.sources.tables import PING_LOG, STATIONS, TIMETABLE, read_table

#: Default cut-off for late-visit changes: the feed's last service day starts.
DEFAULT_AS_OF = dt.datetime(2026, 3, 15, 0, 0, 0)


def _eta_with_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected ETA rows carrying their run's route, from one pass over the pings."""
    prepare(spark)
    visits = visit_ops.stop_visits(read_table(spark, tables_dir, PING_LOG), ("route_id",), (profiles.visit_route_agg(),))
    typed = timetable_ops.typed_stop_times(read_table(spark, tables_dir, TIMETABLE))
    eta = eta_ops.eta_features(visits, typed, "corrected", carry=(profiles.VISIT_ROUTE,))
    return profiles.with_run_route(eta)


def route_hour_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay per route and local scheduled hour."""
    return profiles.route_hour_delays(_eta_with_routes(spark, tables_dir))


def stop_dwell_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell count, mean, median and maximum per station."""
    prepare(spark)
    visits = visit_ops.stop_visits(read_table(spark, tables_dir, PING_LOG))
    typed = timetable_ops.typed_stop_times(read_table(spark, tables_dir, TIMETABLE))
    return profiles.stop_dwell_profile(visits, typed, read_table(spark, tables_dir, STATIONS))


def run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed share of timetabled stops and skipped segments per run."""
    prepare(spark)
    visits = visit_ops.stop_visits(read_table(spark, tables_dir, PING_LOG))
    typed = timetable_ops.typed_stop_times(read_table(spark, tables_dir, TIMETABLE))
    return profiles.run_completeness(visits, typed)


def segment_travel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel-time statistics per trip and stop sequence across days."""
    return profiles.segment_travel_profile(eta_frame(spark, tables_dir, "compat"))


def ingest_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-to-ingestion lag percentiles per service date."""
    prepare(spark)
    return profiles.ingest_lag_percentiles(read_table(spark, tables_dir, PING_LOG))


def vehicle_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings, runs and report span per vehicle and service date."""
    prepare(spark)
    return profiles.vehicle_day_summary(read_table(spark, tables_dir, PING_LOG))


def station_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headways between consecutive arrivals per station and day."""
    prepare(spark)
    visits = visit_ops.stop_visits(read_table(spark, tables_dir, PING_LOG))
    typed = timetable_ops.typed_stop_times(read_table(spark, tables_dir, TIMETABLE))
    return profiles.station_headways(visits, typed)


def headway_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and evenness of headways per route, station, direction and local hour."""
    prepare(spark)
    visits = visit_ops.stop_visits(read_table(spark, tables_dir, PING_LOG), ("route_id",), (profiles.visit_route_agg(),))
    typed = timetable_ops.typed_stop_times(read_table(spark, tables_dir, TIMETABLE))
    return profiles.headway_regularity(profiles.with_run_route(visits), typed)


def late_visit_changes(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Visits that appeared or moved due to pings ingested after ``as_of`` (UTC)."""
    prepare(spark)
    return profiles.late_visit_changes(read_table(spark, tables_dir, PING_LOG), as_of)


def unscheduled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose trip is missing from the timetable."""
    prepare(spark)
    return profiles.unscheduled_runs(read_table(spark, tables_dir, PING_LOG), read_table(spark, tables_dir, TIMETABLE))


def ping_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping defects per service date."""
    prepare(spark)
    return quality.ping_quality_report(read_table(spark, tables_dir, PING_LOG))


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of the ping log."""
    prepare(spark)
    return quality.profile_table(read_table(spark, tables_dir, PING_LOG))


def route_day_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time, early and late visits per route and service day (within one minute)."""
    return profiles.route_day_punctuality(_eta_with_routes(spark, tables_dir))


def delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay added or recovered on each observed segment of every run."""
    return profiles.delay_propagation(eta_frame(spark, tables_dir, "corrected"))


def segment_travel_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed segments with unusually long or short travel times (robust z-score over days)."""
    storage_root(spark)
    # Stored once: both medians and the scores read these rows.
    rows = eta_frame(spark, tables_dir, "compat").select(*visit_ops.VISIT_KEY, "travel_time_second").checkpoint()
    return profiles.segment_travel_anomalies(rows)


def feed_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches where a vehicle stopped reporting for more than three polls."""
    prepare(spark)
    return profiles.feed_silence(read_table(spark, tables_dir, PING_LOG))
