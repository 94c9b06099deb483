"""Jobs over the raw feed: decoding polls, guarding records, registering sources."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.session import prepare, run_folder
from railtrace.sources import feed
from railtrace.sources.catalog import Source, register_sources as register
from railtrace.sources.tables import FEED_MESSAGES, FEED_SNAPSHOTS, PING_LOG, STATIONS, TIMETABLE, read_table, table_path


def snapshot_publish(spark: SparkSession, tables_dir: str, source_id: str = feed.DEFAULT_SOURCE_ID) -> DataFrame:
    """Decode binary polls, publish one envelope record each, report undecodable ones."""
    prepare(spark)
    folder = run_folder(spark, "snapshot_publish")
    decoded = feed.snapshot_envelopes(read_table(spark, tables_dir, FEED_SNAPSHOTS), source_id).checkpoint(eager=True)
    published = decoded.where(F.col("value").isNotNull())
    feed.publish_records(published, f"{folder}/topic")
    decoded.where(F.col("error").isNotNull()).select("snapshot_id", "error").write.mode("overwrite").parquet(
        f"{folder}/decode_failures"
    )
    return published.select("snapshot_id", "feed_timestamp", "entity_count", "vehicle_count", "value")


def feed_schema_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every record; quarantine rejects with their raw value, ingest the valid ones."""
    prepare(spark)
    folder = run_folder(spark, "feed_schema_guard")
    judged = feed.schema_guard(read_table(spark, tables_dir, FEED_MESSAGES)).checkpoint(eager=True)
    judged.where(F.col("status") == "rejected").select(
        "msg_offset", "topic", "msg_partition", "msg_timestamp", "reason", "value"
    ).write.mode("overwrite").parquet(f"{folder}/quarantine")
    feed.feed_pings(judged.where(F.col("status") == "valid")).write.mode("append").parquet(f"{folder}/{PING_LOG}")
    return judged.select("msg_offset", "status", "reason", "entity_count", "vehicle_count")


def register_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the ping log, timetable and stations under stable names."""
    prepare(spark)
    database = "rail_" + hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:10]
    sources = [
        Source(PING_LOG, table_path(tables_dir, PING_LOG)),
        Source(TIMETABLE, table_path(tables_dir, TIMETABLE)),
        Source(STATIONS, table_path(tables_dir, STATIONS)),
    ]
    return register(spark, sources, database)
