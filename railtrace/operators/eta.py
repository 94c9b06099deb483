"""The ETA feature table: each stop visit with its schedule and its next visit.

Two modes share one plan:

* ``compat`` reproduces the original feature table bit for bit. Scheduled
  clocks wrap at 24:00 (a hop from 23:58 to 24:01 looks like -86220 s), and
  the departure delay joins a UTC clock to the local service date and counts
  early as positive.
* ``corrected`` keeps service-day clocks past midnight and counts delay
  positive when the train is late.

With ``D`` the service date's midnight in epoch seconds, ``s`` a clock in
seconds after service midnight, ``z`` the zone offset and ``dep`` the actual
departure:

============================  ===========================  ===================
value                         compat                       corrected
============================  ===========================  ===================
scheduled instant             D + (s mod 86400) - z        D + s - z
departure delay               D + ((s - z) mod 86400) - dep  dep - (D + s - z)
============================  ===========================  ===================

Plan shape: visits are aggregated on their full key, joined to the typed
timetable on (trip, sequence) and windowed per run. Each step partitions on a
different key, so each has its own exchange, but only the first one moves
pings; the later two move visits, which are far fewer. A run's window holds
one row per observed stop, so even a hot line's partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtrace.functions import sql_fragments as _q
from railtrace.functions.parsing import SECONDS_PER_DAY, seconds_to_timestamp, service_day_start
from railtrace.operators.visits import RUN_KEY, VISIT_KEY

#: Tokyo is UTC+9 all year.
SERVICE_ZONE_OFFSET_SECONDS = 32400
MODES = ("compat", "corrected")

ETA_COLUMNS = [
    "start_date",
    "trip_id",
    "current_stop_sequence",
    "arrival_time",
    "departure_time",
    "next_arrival_time",
    "travel_time_second",
    "scheduled_arrival_time",
    "scheduled_departure_time",
    "next_scheduled_arrival_time",
    "scheduled_travel_time_second",
    "departure_delay_time_second",
    "producer_timestamp",
]


def run_order(*tie_breaks: str) -> Window:
    """Rows of one run by stop sequence, nulls first, then by ``tie_breaks``."""
    order = [F.col("current_stop_sequence").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in tie_breaks]
    return Window.partitionBy(*RUN_KEY).orderBy(*order)


def join_schedule(visits: DataFrame, typed_times: DataFrame) -> DataFrame:
    """Left join of visits to timetable rows on trip and sequence (no date).

    A visit without timetable rows keeps one row with a null schedule; a
    repeated timetable key yields one row per timetable row.
    """
    times = typed_times.select(
        "trip_id",
        F.col("stop_sequence").alias("current_stop_sequence"),
        F.unix_seconds("scheduled_arrival_time").alias("_s_arr"),
        F.unix_seconds("scheduled_departure_time").alias("_s_dep"),
    )
    return visits.join(times, ["trip_id", "current_stop_sequence"], "left")


def eta_features(
    visits: DataFrame,
    typed_times: DataFrame,
    mode: str = "compat",
    zone_offset_seconds: int = SERVICE_ZONE_OFFSET_SECONDS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Stop visits with schedule, next observed visit, travel times and delay.

    ``carry`` names extra visit columns to pass through to the output.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    z = F.lit(zone_offset_seconds)
    day = service_day_start("start_date")
    s_arr, s_dep = F.col("_s_arr"), F.col("_s_dep")
    dep = F.unix_seconds("departure_time")
    if mode == "compat":
        sched_arr = day + F.pmod(s_arr, F.lit(SECONDS_PER_DAY)) - z
        sched_dep = day + F.pmod(s_dep, F.lit(SECONDS_PER_DAY)) - z
        delay = day + F.pmod(s_dep - z, F.lit(SECONDS_PER_DAY)) - dep
    else:
        sched_arr = day + s_arr - z
        sched_dep = day + s_dep - z
        delay = dep - (day + s_dep - z)

    # Rows that share a repeated timetable key are ordered by their schedule
    # so that "next" is deterministic.
    w = run_order("_s_arr", "_s_dep")
    based = join_schedule(visits, typed_times).select(
        *VISIT_KEY,
        "arrival_time",
        "departure_time",
        seconds_to_timestamp(sched_arr).alias("scheduled_arrival_time"),
        seconds_to_timestamp(sched_dep).alias("scheduled_departure_time"),
        delay.alias("departure_delay_time_second"),
        F.col("producer_timestamp_ts").alias("producer_timestamp"),
        "_s_arr",
        "_s_dep",
        *carry,
    )
    with_next = based.select(
        "*",
        F.lead("arrival_time").over(w).alias("next_arrival_time"),
        F.lead("scheduled_arrival_time").over(w).alias("next_scheduled_arrival_time"),
    )
    return with_next.select(
        *VISIT_KEY,
        "arrival_time",
        "departure_time",
        "next_arrival_time",
        (F.unix_seconds("next_arrival_time") - F.unix_seconds("arrival_time")).alias("travel_time_second"),
        "scheduled_arrival_time",
        "scheduled_departure_time",
        "next_scheduled_arrival_time",
        (F.unix_seconds("next_scheduled_arrival_time") - F.unix_seconds("scheduled_arrival_time")).alias(
            "scheduled_travel_time_second"
        ),
        "departure_delay_time_second",
        "producer_timestamp",
        *carry,
    )


def run_order_columns() -> list:
    """Stored order of visit-grained tables: date, trip and sequence, nulls first."""
    return [F.col(c).asc_nulls_first() for c in VISIT_KEY]


def sort_by_run(df: DataFrame) -> DataFrame:
    """Global order by date, trip and sequence, nulls first (for stored tables)."""
    return df.orderBy(*run_order_columns())


# Equivalent statements of the ETA table in both modes, in DuckDB SQL, for tests.
ETA_FEATURES_SQL = _q.eta_select("compat")
ETA_FEATURES_CORRECTED_SQL = _q.eta_select("corrected")
