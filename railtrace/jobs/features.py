"""Jobs that derive per-visit features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtrace.jobs.visits import eta_frame
from railtrace.operators import features as feat
from railtrace.operators import timetable as timetable_ops
from railtrace.operators import visits as visit_ops
from railtrace.operators.profiles import visit_route_agg, with_run_route
from railtrace.session import prepare, storage_root
from railtrace.sources.tables import PING_LOG, STATIONS, TIMETABLE, read_table


def _sources(spark: SparkSession, tables_dir: str):
    prepare(spark)
    pings = read_table(spark, tables_dir, PING_LOG)
    typed = timetable_ops.typed_stop_times(read_table(spark, tables_dir, TIMETABLE))
    stops = read_table(spark, tables_dir, STATIONS)
    return pings, typed, stops


def arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay of every ETA row (corrected clocks), late positive."""
    return feat.arrival_delay(eta_frame(spark, tables_dir, "corrected"))


def dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed stop duration of every visit."""
    prepare(spark)
    return visit_ops.dwell_time(visit_ops.stop_visits(read_table(spark, tables_dir, PING_LOG)))


def previous_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell at the previous observed stop, else the mean of earlier stops."""
    prepare(spark)
    return feat.previous_dwell(visit_ops.stop_visits(read_table(spark, tables_dir, PING_LOG)))


def distance_to_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance to the next observed visit's station."""
    pings, typed, stops = _sources(spark, tables_dir)
    d = feat.distance_to_next(visit_ops.stop_visits(pings), typed, stops)
    return d.select(*visit_ops.VISIT_KEY, "stop_id", "next_stop_id", "distance_m")


def _speed_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    pings, typed, stops = _sources(spark, tables_dir)
    visits = visit_ops.stop_visits(pings, ("speed",), (feat.reported_speed_agg(),))
    return feat.segment_speed(feat.distance_to_next(visits, typed, stops, carry=("reported_speed",)))


def segment_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reported speed of a visit's pings, else distance over travel time."""
    return _speed_frame(spark, tables_dir).drop("distance_m")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores and min-max scaling of distance to next stop and speed."""
    storage_root(spark)
    # Stored once: the statistics and the scaling both read these rows.
    frame = _speed_frame(spark, tables_dir).drop("speed_source").checkpoint(eager=True)
    return feat.scale_columns(frame, {"distance_m": "distance", "speed_mps": "speed"})


def time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local (UTC+9) hour of arrival and its time-of-day label per visit."""
    prepare(spark)
    return feat.time_of_day(visit_ops.stop_visits(read_table(spark, tables_dir, PING_LOG)))


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot route and time-of-day arrays per visit."""
    prepare(spark)
    storage_root(spark)
    pings = read_table(spark, tables_dir, PING_LOG)
    visits = with_run_route(visit_ops.stop_visits(pings, ("route_id",), (visit_route_agg(),)))
    return feat.one_hot_features(feat.time_of_day(visits, carry=("route_id",)).checkpoint())
