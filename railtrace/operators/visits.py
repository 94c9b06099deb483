"""From raw pings to stop visits.

A *run* is one (``start_date``, ``trip_id``); a *visit* is every ping of a run
at one stop sequence. Visits are the grain of everything downstream.

Scale notes: :func:`stop_visits` is a single hash aggregation on the full
visit key. Spark combines map-side first, so repeated and re-sent pings
collapse before the shuffle, and a hot line (one trip holding a large share
of all pings) is spread over its many (date, sequence) keys rather than
landing in one task. Min and max are order-free, so late and repeated pings
do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtrace.functions import sql_fragments as _q
from railtrace.functions.parsing import epoch_text_to_timestamp, truncated_timestamp, whole_number

RUN_KEY = ["start_date", "trip_id"]
VISIT_KEY = ["start_date", "trip_id", "current_stop_sequence"]


def typed_positions(pings: DataFrame) -> DataFrame:
    """Every ping with an integer sequence and whole-second timestamps."""
    return pings.select(
        "source_id",
        "entity_id",
        "trip_id",
        "start_date",
        "schedule_relationship",
        "latitude",
        "longitude",
        whole_number("current_stop_sequence").alias("current_stop_sequence"),
        "current_status",
        "vehicle_id",
        "processing_timestamp",
        truncated_timestamp("producer_timestamp").alias("producer_timestamp_ts"),
        epoch_text_to_timestamp("vehicle_timestamp_str").alias("vehicle_timestamp_ts"),
    )


def visit_pings(pings: DataFrame, *extra: str) -> DataFrame:
    """The narrow typed projection the visit aggregation needs."""
    return pings.select(
        "start_date",
        "trip_id",
        whole_number("current_stop_sequence").alias("current_stop_sequence"),
        epoch_text_to_timestamp("vehicle_timestamp_str").alias("vehicle_time"),
        truncated_timestamp("producer_timestamp").alias("producer_time"),
        *extra,
    )


def stop_visits(pings: DataFrame, extra_columns: tuple[str, ...] = (), extra_aggs: tuple = ()) -> DataFrame:
    """One row per (start_date, trip_id, sequence); null keys group together.

    ``arrival_time`` is the earliest and ``departure_time`` the latest vehicle
    time of the visit; ``producer_timestamp_ts`` the latest producer time.
    ``extra_aggs`` over ``extra_columns`` ride along in the same aggregation,
    so features that need other ping columns cost no second pass.
    """
    return (
        visit_pings(pings, *extra_columns)
        .groupBy(*VISIT_KEY)
        .agg(
            F.min("vehicle_time").alias("arrival_time"),
            F.max("vehicle_time").alias("departure_time"),
            F.max("producer_time").alias("producer_timestamp_ts"),
            *extra_aggs,
        )
    )


def dwell_time(visits: DataFrame) -> DataFrame:
    """Observed stop duration of each visit, in seconds."""
    return visits.select(
        *VISIT_KEY,
        (F.unix_seconds("departure_time") - F.unix_seconds("arrival_time")).alias("dwell_second"),
    )


# Equivalent statements of the queries above, in DuckDB SQL, for tests.

TYPED_POSITIONS_SQL = f"""WITH {_q.PINGS_CTE}
SELECT source_id, entity_id, trip_id, start_date, schedule_relationship, latitude, longitude,
       seq AS current_stop_sequence, current_status, vehicle_id,
       {_q.utc('processing_timestamp')} AS processing_timestamp,
       {_q.ts('pt')} AS producer_timestamp_ts, {_q.ts('vt')} AS vehicle_timestamp_ts
FROM pings"""

STOP_VISITS_SQL = f"""WITH {_q.VISITS_CTE}
SELECT start_date, trip_id, seq AS current_stop_sequence, {_q.ts('arr')} AS arrival_time,
       {_q.ts('dep')} AS departure_time, {_q.ts('pt')} AS producer_timestamp_ts
FROM visits"""
