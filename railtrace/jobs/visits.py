"""Jobs that build and store the visit and ETA layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from railtrace.operators import eta as eta_ops
from railtrace.operators import timetable as timetable_ops
from railtrace.operators import visits as visit_ops
from railtrace.plans import layers
from railtrace.session import home_folder, prepare, run_folder
from railtrace.sources.tables import PING_LOG, STATIONS, TIMETABLE, read_table


def typed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping, typed; repeats kept."""
    prepare(spark)
    return visit_ops.typed_positions(read_table(spark, tables_dir, PING_LOG))


def stop_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and store the stop-visit table; return the stored rows."""
    prepare(spark)
    visits = visit_ops.stop_visits(read_table(spark, tables_dir, PING_LOG))
    return layers.materialize(visits, f"{home_folder(spark, tables_dir, 'stop_visits')}/silver_vehicle_positions", sort_runs="local")


def typed_stop_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and store the typed timetable; return the stored rows."""
    prepare(spark)
    typed = timetable_ops.typed_stop_times(read_table(spark, tables_dir, TIMETABLE))
    return layers.materialize(typed, f"{home_folder(spark, tables_dir, 'typed_stop_times')}/silver_stop_times")


def timetable_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timetable keys that occur more than once."""
    prepare(spark)
    return timetable_ops.timetable_key_check(read_table(spark, tables_dir, TIMETABLE))


def eta_frame(spark: SparkSession, tables_dir: str, mode: str = "compat") -> DataFrame:
    """The ETA feature table as a lazy plan over the sources (not stored)."""
    prepare(spark)
    visits = visit_ops.stop_visits(read_table(spark, tables_dir, PING_LOG))
    typed = timetable_ops.typed_stop_times(read_table(spark, tables_dir, TIMETABLE))
    return eta_ops.eta_features(visits, typed, mode)


def eta_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and store the gold ETA table (compatible mode), sorted by run."""
    gold = eta_frame(spark, tables_dir, "compat")
    return layers.materialize(gold, f"{home_folder(spark, tables_dir, 'eta_features')}/gold_eta_features", sort_runs="global")


def eta_features_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ETA table with service-day clocks past midnight and late-positive delay."""
    return eta_frame(spark, tables_dir, "corrected")


def refresh_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all six stored layers; one row per table with its row count."""
    prepare(spark)
    return layers.refresh_layers(
        spark,
        read_table(spark, tables_dir, PING_LOG),
        read_table(spark, tables_dir, TIMETABLE),
        read_table(spark, tables_dir, STATIONS),
        home_folder(spark, tables_dir, "layers"),
    )


def refresh_changed_days(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Build the visit and ETA tables as of ``as_of``, then rebuild the dates that later pings touch.

    Both tables can be queried as ``rail.stop_visits`` and ``rail.eta_features``.
    """
    prepare(spark)
    pings, stop_times = read_table(spark, tables_dir, PING_LOG), read_table(spark, tables_dir, TIMETABLE)
    home = run_folder(spark, "refresh_changed_days")
    layers.refresh_changed_days(pings, stop_times, home, until=as_of)
    days = layers.refresh_changed_days(pings, stop_times, home)
    layers.name_tables(spark, home)
    return days


def refresh_recent_eta(spark: SparkSession, tables_dir: str, target: str, since: str) -> DataFrame:
    """Rebuild the date-partitioned ETA table at ``target`` for service dates from ``since`` on."""
    prepare(spark)
    return layers.refresh_service_dates(
        read_table(spark, tables_dir, PING_LOG), read_table(spark, tables_dir, TIMETABLE), target, since
    )
