"""Broker and topic monitoring from the record log and scraped metric samples.

Rates are hourly windows over the record log; metric views select, roll up,
find scrape gaps and find sustained low-traffic episodes. Series logic uses
:mod:`railtrace.functions.series`, so a long or busy series never lands in a
single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.functions import sql_fragments as _q
from railtrace.functions.parsing import is_json_object, utc_instant
from railtrace.functions.series import with_neighbours, with_running_count
from railtrace.session import storage_root

HOUR = 3600
#: Broker metrics are scraped every 15 seconds.
SCRAPE_SECONDS = 15
SAMPLES_PER_HOUR = HOUR // SCRAPE_SECONDS


def hour_start(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / HOUR) * HOUR)


def throughput_rates(messages: DataFrame) -> DataFrame:
    """Per-second message, byte and failure rates per (hour, topic, partition)."""
    per_hour = (
        messages.select(
            hour_start("msg_timestamp").alias("window_start"),
            "topic",
            "msg_partition",
            F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("_bytes"),
            (~is_json_object(F.col("value"))).alias("_failed"),
        )
        .groupBy("window_start", "topic", "msg_partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("_bytes").alias("bytes"),
            F.count_if("_failed").alias("failures"),
        )
    )
    return per_hour.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "topic",
        "msg_partition",
        "messages",
        "bytes",
        "failures",
        (F.col("messages") / HOUR).alias("messages_per_sec"),
        (F.col("bytes") / HOUR).alias("bytes_per_sec"),
        (F.col("failures") / HOUR).alias("failures_per_sec"),
    )


def metric_series(
    samples: DataFrame,
    metric: str = "messages_in_per_sec",
    instance: str | None = None,
    end: dt.datetime | str | None = None,
    range_seconds: int = 15 * 60,
) -> DataFrame:
    """Samples of one metric (and optionally one instance) in [end - range, end].

    ``end`` (a UTC instant, or text in the session zone) defaults to the
    latest sample time in the table. It is looked up first as a single
    number, so the selection below is made of constants that the Parquet
    scan can use to skip data.
    """
    if end is None:
        end_us = samples.agg(F.max(F.unix_micros("ts"))).first()[0]
    else:
        end_us = samples.sparkSession.range(1).select(F.unix_micros(utc_instant(end))).first()[0]
    if end_us is None:
        return samples.where(F.lit(False)).select("metric", "instance", "ts", "value")
    start = F.timestamp_micros(F.lit(end_us - range_seconds * 1_000_000))
    cond = (F.col("metric") == metric) & F.col("ts").between(start, F.timestamp_micros(F.lit(end_us)))
    if instance is not None:
        cond = cond & (F.col("instance") == instance)
    return samples.where(cond).select("metric", "instance", "ts", "value")


def metric_hourly_rollup(samples: DataFrame) -> DataFrame:
    """Hourly count, NaN count, mean, min, max and missing scrapes per series."""
    clean = F.when(~F.isnan("value"), F.col("value"))
    return (
        samples.select("metric", "instance", hour_start("ts").alias("window_start"), "value", clean.alias("_v"))
        .groupBy("metric", "instance", "window_start")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(F.isnan("value")).alias("nan_samples"),
            F.avg("_v").alias("mean"),
            F.min("_v").alias("min_value"),
            F.max("_v").alias("max_value"),
        )
        .withColumn("missing", F.greatest(F.lit(SAMPLES_PER_HOUR) - F.col("samples"), F.lit(0)).cast("long"))
    )


def archive_list(records: DataFrame, block: int = 1_000_000) -> DataFrame:
    """What a topic archive holds per (topic, partition, UTC day), and the offsets lost before those records.

    An offset is lost if it lies between a record and the next lower one of its
    partition, on whatever day that was. Neighbours are sought within blocks of
    offsets; only the highest offset of each block is compared across blocks.
    """
    keys = ["topic", "msg_partition"]
    rows = records.select(
        *keys,
        F.to_date("msg_timestamp").alias("day"),
        "msg_offset",
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("size"),
        F.floor(F.col("msg_offset") / block).alias("block"),
    )
    ends = rows.groupBy(*keys, "block").agg(F.max("msg_offset").alias("end"))
    ends = ends.select(*keys, "block", F.lag("end").over(Window.partitionBy(*keys).orderBy("block")).alias("end_before"))
    before = F.lag("msg_offset").over(Window.partitionBy(*keys, "block").orderBy("msg_offset"))
    lost = F.col("msg_offset") - F.coalesce("before", "end_before", F.col("msg_offset") - 1) - 1
    return (
        rows.withColumn("before", before)
        .join(ends, [*keys, "block"])
        .groupBy(*keys, "day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("size").alias("bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(lost).alias("lost_offsets"),
        )
    )


def scrape_gaps(samples: DataFrame, step_seconds: int = SCRAPE_SECONDS) -> DataFrame:
    """Consecutive samples more than one scrape apart, with the scrapes missed."""
    keys = ["metric", "instance"]
    rows = with_neighbours(samples.select(*keys, "ts"), keys, "ts")
    gap_us = F.unix_micros("_next_ts") - F.unix_micros("ts")
    return rows.where(gap_us > step_seconds * 1_000_000).select(
        *keys,
        F.col("ts").alias("gap_after"),
        F.col("_next_ts").alias("gap_before"),
        F.greatest(F.floor(gap_us / (step_seconds * 1_000_000)) - 1, F.lit(0)).cast("long").alias("missing"),
    )


def sustained_alerts(
    samples: DataFrame,
    metric: str = "messages_in_per_sec",
    threshold: float = 1000.0,
    duration_seconds: int = 300,
    step_seconds: int = SCRAPE_SECONDS,
) -> DataFrame:
    """Episodes where an instance stayed below ``threshold`` for ``duration_seconds``.

    A stretch is a maximal run of low samples, each at most one scrape after
    the previous; a missed scrape ends it. NaN is never low.
    """
    keys = ["instance"]
    storage_root(samples.sparkSession)
    low = samples.where(F.col("metric") == metric).select(
        "instance", "ts", F.coalesce(F.col("value") < threshold, F.lit(False)).alias("low")
    )
    rows = with_neighbours(low, keys, "ts", carry=["low"])
    continues = (
        F.coalesce(F.col("_prev_low"), F.lit(False))
        & ((F.unix_micros("ts") - F.unix_micros("_prev_ts")) <= step_seconds * 1_000_000)
    )
    # Stored once: the running count reads these rows twice (per row and per bucket).
    rows = rows.withColumn("_starts", F.col("low") & ~continues).checkpoint(eager=True)
    rows = with_running_count(rows, keys, "ts", "_starts", "_stretch")
    stretches = (
        rows.where("low")
        .groupBy("instance", "_stretch")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("last_low_at"),
            F.count(F.lit(1)).alias("samples"),
            F.max_by("_next_ts", "ts").alias("resolved_at"),
        )
    )
    return stretches.where(
        F.unix_micros("last_low_at") - F.unix_micros("started_at") >= duration_seconds * 1_000_000
    ).select(
        "instance",
        "started_at",
        (F.col("started_at") + F.make_dt_interval(secs=F.lit(duration_seconds))).alias("fired_at"),
        "last_low_at",
        "resolved_at",
        "samples",
    )


# Equivalent statements of the monitoring views, in DuckDB SQL, for tests.
_HOUR_START = "time_bucket(INTERVAL 1 HOUR, {c})"
_JSON_OBJECT = (
    "(CASE WHEN json_valid(try(decode(value))) THEN json_type(try(decode(value))) = 'OBJECT' ELSE false END)"
)

THROUGHPUT_RATES_SQL = f"""WITH m AS (SELECT *, {_q.utc('msg_timestamp')} AS t FROM feed_messages)
SELECT time_bucket(INTERVAL 1 HOUR, t) AS window_start, time_bucket(INTERVAL 1 HOUR, t) + INTERVAL 1 HOUR AS window_end,
       topic, msg_partition, count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS bytes,
       count(*) FILTER (WHERE NOT coalesce({_JSON_OBJECT}, false)) AS failures,
       count(*) / 3600 AS messages_per_sec, sum(coalesce(octet_length(value), 0)) / 3600 AS bytes_per_sec,
       count(*) FILTER (WHERE NOT coalesce({_JSON_OBJECT}, false)) / 3600 AS failures_per_sec
FROM m GROUP BY 1, 2, 3, 4"""

METRIC_SERIES_SQL = f"""WITH s AS (SELECT metric, instance, {_q.utc('ts')} AS ts, value FROM metric_samples)
SELECT * FROM s
WHERE metric = 'messages_in_per_sec'
  AND ts BETWEEN (SELECT max(ts) FROM s) - INTERVAL 15 MINUTE AND (SELECT max(ts) FROM s)"""

METRIC_HOURLY_ROLLUP_SQL = f"""WITH s AS (SELECT metric, instance, {_q.utc('ts')} AS ts, value FROM metric_samples)
SELECT metric, instance, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS samples,
       sum(CASE WHEN CAST(value AS VARCHAR) = 'nan' THEN 1 ELSE 0 END) AS nan_samples,
       avg(CASE WHEN NOT CAST(value AS VARCHAR) = 'nan' THEN value END) AS mean,
       min(CASE WHEN NOT CAST(value AS VARCHAR) = 'nan' THEN value END) AS min_value,
       max(CASE WHEN NOT CAST(value AS VARCHAR) = 'nan' THEN value END) AS max_value, greatest(240 - count(*), 0) AS missing
FROM s GROUP BY 1, 2, 3"""

SCRAPE_GAPS_SQL = f"""WITH s AS (SELECT metric, instance, {_q.utc('ts')} AS ts FROM metric_samples),
n AS (SELECT *, lead(ts) OVER (PARTITION BY metric, instance ORDER BY ts) AS nxt FROM s)
SELECT metric, instance, ts AS gap_after, nxt AS gap_before,
       greatest(CAST(floor((epoch_us(nxt) - epoch_us(ts)) / 15000000) AS BIGINT) - 1, 0) AS missing
FROM n WHERE epoch_us(nxt) - epoch_us(ts) > 15000000"""

SUSTAINED_ALERTS_SQL = f"""WITH s AS (
    SELECT instance, {_q.utc('ts')} AS ts, coalesce(value < 1000, false) AND NOT CAST(value AS VARCHAR) = 'nan' AS low
    FROM metric_samples WHERE metric = 'messages_in_per_sec'
),
n AS (
    SELECT *, lag(ts) OVER w AS pts, lag(low) OVER w AS plow, lead(ts) OVER w AS nts
    FROM s WINDOW w AS (PARTITION BY instance ORDER BY ts)
),
f AS (
    SELECT *, CASE WHEN low AND NOT (coalesce(plow, false) AND epoch_us(ts) - epoch_us(pts) <= 15000000)
                   THEN 1 ELSE 0 END AS starts
    FROM n
),
g AS (SELECT *, sum(starts) OVER (PARTITION BY instance ORDER BY ts) AS stretch FROM f),
st AS (
    SELECT instance, stretch, min(ts) AS started_at, max(ts) AS last_low_at, count(*) AS samples,
           arg_max(nts, ts) AS resolved_at
    FROM g WHERE low GROUP BY 1, 2
)
SELECT instance, started_at, started_at + INTERVAL 300 SECOND AS fired_at, last_low_at, resolved_at, samples
FROM st WHERE epoch_us(last_low_at) - epoch_us(started_at) >= 300000000"""

ARCHIVE_TOPIC_SQL = f"""WITH m AS (
    SELECT *, msg_offset - lag(msg_offset, 1, msg_offset - 1) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1
           AS lost
    FROM feed_messages
)
SELECT topic, msg_partition, CAST({_q.utc('msg_timestamp')} AS DATE) AS day, count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS bytes, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(lost) AS lost_offsets
FROM m GROUP BY ALL"""
