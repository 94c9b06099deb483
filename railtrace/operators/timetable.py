"""Typing and checking the text timetable.

Timetable clocks are service-day clocks: ``25:10:00`` is 01:10 on the next
calendar day. They are carried as seconds after the service day's midnight,
stored as an offset from the epoch so the value stays a timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtrace.functions import sql_fragments as _q
from railtrace.functions.parsing import clock_seconds, seconds_to_timestamp, whole_number

TIMETABLE_COLUMNS = [
    "trip_id",
    "arrival_time",
    "departure_time",
    "stop_id",
    "stop_sequence",
    "stop_headsign",
    "pickup_type",
    "drop_off_type",
    "shape_dist_traveled",
    "timepoint",
]


def typed_stop_times(stop_times: DataFrame, *carry: str) -> DataFrame:
    """Integer sequence and clock offsets from 1970-01-01 00:00 UTC, after any carried columns; rows kept as they are."""
    return stop_times.select(
        *carry,
        "trip_id",
        whole_number("stop_sequence").alias("stop_sequence"),
        seconds_to_timestamp(clock_seconds("arrival_time")).alias("scheduled_arrival_time"),
        seconds_to_timestamp(clock_seconds("departure_time")).alias("scheduled_departure_time"),
        "stop_id",
    )


def timetable_key_check(stop_times: DataFrame) -> DataFrame:
    """Timetable keys (trip, sequence) that occur more than once.

    ``distinct_rows`` of 1 means the key is a pure repeat; more means the
    timetable disagrees with itself. One aggregation, no self-join.
    """
    row = F.struct(*[F.col(c) for c in TIMETABLE_COLUMNS])
    return (
        stop_times.select("trip_id", whole_number("stop_sequence").alias("stop_sequence"), row.alias("row"))
        .groupBy("trip_id", "stop_sequence")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("row").alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


# Equivalent statements of the queries above, in DuckDB SQL, for tests.
TYPED_STOP_TIMES_SQL = f"""WITH {_q.TIMES_CTE}
SELECT trip_id, seq AS stop_sequence, {_q.ts('s_arr')} AS scheduled_arrival_time,
       {_q.ts('s_dep')} AS scheduled_departure_time, stop_id
FROM times"""

TIMETABLE_KEY_CHECK_SQL = f"""SELECT trip_id, {_q.whole('stop_sequence')} AS stop_sequence,
       count(*) AS row_count,
       count(DISTINCT (trip_id, arrival_time, departure_time, stop_id, stop_sequence, stop_headsign,
                       pickup_type, drop_off_type, shape_dist_traveled, timepoint)) AS distinct_rows
FROM stop_times
GROUP BY 1, 2
HAVING count(*) > 1"""
