"""Streaming aggregates over the ping log and the message topic.

Windowed counts run in update mode: each micro-batch emits the windows it
changed and :func:`railtrace.streaming.sinks.upsert` replaces them in a
table partitioned by window day. The watermark bounds the state: a window
is dropped from state, and its row in the table is final, once the
watermark passes its end. Live stop visits use Spark's session windows,
which emit a session once the watermark closes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtrace.functions import sql_fragments as _q
from railtrace.functions.parsing import DIGITS_ONLY, seconds_to_timestamp, whole_number
from railtrace.functions.parsing import is_json_object
from railtrace.operators.profiles import MIN_VALID_EPOCH_SECONDS

#: Pings up to this late (behind the newest event time seen) still count.
PING_LATENESS = "72 hours"
#: Records up to this late still count in topic rates.
RECORD_LATENESS = "3 hours"


def event_time(vehicle_time_text: Column | str = "vehicle_timestamp_str") -> Column:
    """The vehicle's report time when it is trimmed digits on or after 2000-01-01."""
    c = F.col(vehicle_time_text) if isinstance(vehicle_time_text, str) else vehicle_time_text
    text = F.trim(c)
    seconds = F.when(text.rlike(DIGITS_ONLY), text.try_cast("bigint"))
    return F.when(seconds >= MIN_VALID_EPOCH_SECONDS, seconds_to_timestamp(seconds))


def timed_pings(pings: DataFrame, lateness: str = PING_LATENESS) -> DataFrame:
    """Pings with a usable event time, watermarked."""
    return (
        pings.withColumn("event_time", event_time())
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
    )


def _window_columns(w: str = "window") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def route_windows(pings: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Pings, stopped pings and mean speed per (tumbling window, route)."""
    return (
        timed_pings(pings)
        .groupBy(F.window("event_time", size).alias("window"), "route_id")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_if(F.col("current_status") == "STOPPED_AT").alias("stopped"),
            F.avg("speed").alias("mean_speed"),
        )
        .select(*_window_columns(), "route_id", "pings", "stopped", "mean_speed")
    )


def active_vehicles(pings: DataFrame, size: str = "10 minutes", slide: str = "5 minutes", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles (HyperLogLog++, bounded state) and exact pings per sliding window."""
    return (
        timed_pings(pings)
        .groupBy(F.window("event_time", size, slide).alias("window"))
        .agg(
            F.approx_count_distinct("vehicle_id", rsd).alias("vehicles"),
            F.count(F.lit(1)).alias("pings"),
            F.count("vehicle_id").alias("_vehicle_rows"),
        )
        .select(*_window_columns(), "vehicles", "pings", "_vehicle_rows")
    )


def message_rates(messages: DataFrame, size: str = "1 minute", lateness: str = RECORD_LATENESS) -> DataFrame:
    """Records, bytes and unparseable records per (minute, topic) of broker time."""
    return (
        messages.withWatermark("msg_timestamp", lateness)
        .groupBy(F.window("msg_timestamp", size).alias("window"), "topic")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")).alias("bytes"),
            F.count_if(~is_json_object(F.col("value"))).alias("not_json"),
        )
        .select(*_window_columns(), "topic", "records", "bytes", "not_json")
    )


def running_totals(pings: DataFrame) -> DataFrame:
    """Pings, rows with a vehicle and the latest ingestion per (source, status)."""
    return pings.groupBy("source_id", "current_status").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count("vehicle_id").alias("vehicles_rows"),
        F.max("processing_timestamp").alias("last_processing_time"),
    )


def stop_sessions(pings: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Live stop visits: sessions of pings per (run, sequence) closed after ``gap`` without pings."""
    keyed = timed_pings(pings).withColumn("current_stop_sequence", whole_number("current_stop_sequence"))
    return (
        keyed.groupBy("start_date", "trip_id", "current_stop_sequence", F.session_window("event_time", gap).alias("s"))
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.max_by("current_status", "event_time").alias("last_status"),
        )
        .select(
            "start_date",
            "trip_id",
            "current_stop_sequence",
            F.col("s.start").alias("session_start"),
            F.col("s.end").alias("session_end"),
            "pings",
            "last_status",
        )
    )


# Equivalent statements of the final stream results, in DuckDB SQL, for tests.
TIMED_PINGS_CTE = f"""timed AS (
    SELECT *, {_q.digits('vehicle_timestamp_str')} AS s FROM vehicle_positions
),
valid AS (SELECT *, {_q.ts('s')} AS event_time FROM timed WHERE s >= 946684800)"""

STREAM_TIME_WINDOWS_SQL = f"""WITH {TIMED_PINGS_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end, route_id,
       count(*) AS pings, count(*) FILTER (WHERE current_status = 'STOPPED_AT') AS stopped, avg(speed) AS mean_speed
FROM valid GROUP BY 1, 2, 3"""

STREAM_RUNNING_TOTALS_SQL = f"""SELECT source_id, current_status, count(*) AS pings, count(vehicle_id) AS vehicles_rows,
       max({_q.utc('processing_timestamp')}) AS last_processing_time
FROM vehicle_positions GROUP BY 1, 2"""

STREAM_MESSAGE_RATES_SQL = f"""WITH m AS (SELECT *, {_q.utc('msg_timestamp')} AS t FROM feed_messages)
SELECT time_bucket(INTERVAL 1 MINUTE, t) AS window_start, time_bucket(INTERVAL 1 MINUTE, t) + INTERVAL 1 MINUTE AS window_end,
       topic, count(*) AS records, sum(coalesce(octet_length(value), 0)) AS bytes,
       count(*) FILTER (WHERE NOT (CASE WHEN json_valid(try(decode(value)))
                                        THEN json_type(try(decode(value))) = 'OBJECT' ELSE false END)) AS not_json
FROM m GROUP BY 1, 2, 3"""
