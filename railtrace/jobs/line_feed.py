"""Jobs over the polls of single lines: alerts, crowding and forecast checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtrace.operators import line_feed
from railtrace.operators.visits import stop_visits
from railtrace.session import prepare, run_folder
from railtrace.sources.tables import LINE_POLLS, PING_LOG, read_table


def _decoded_polls(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Entities of all polls, decoded once; polls that fail to decode are stored as ``decode_failures``."""
    prepare(spark)
    folder = run_folder(spark, job)
    entities = line_feed.poll_entities(read_table(spark, tables_dir, LINE_POLLS)).checkpoint()
    entities.where("error IS NOT NULL").select("poll_id", "fetched_at", "error").write.parquet(f"{folder}/decode_failures")
    return entities.where("error IS NULL")


def service_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current entry of every service alert."""
    return line_feed.service_alerts(_decoded_polls(spark, tables_dir, "service_alerts"))


def crowding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full trains are per route and local hour."""
    return line_feed.crowding_profile(_decoded_polls(spark, tables_dir, "crowding_profile"))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the operator's arrival forecasts by route and lead time."""
    entities = _decoded_polls(spark, tables_dir, "forecast_accuracy")
    return line_feed.forecast_accuracy(entities, stop_visits(read_table(spark, tables_dir, PING_LOG)))
