"""Jobs that watch the message topic and the broker metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtrace.operators import monitoring
from railtrace.session import prepare
from railtrace.sources.tables import FEED_MESSAGES, METRIC_SAMPLES, read_table


def throughput_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-second message, byte and failure rates of the topic."""
    prepare(spark)
    return monitoring.throughput_rates(read_table(spark, tables_dir, FEED_MESSAGES))


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last fifteen minutes of incoming message rate, all instances."""
    prepare(spark)
    return monitoring.metric_series(read_table(spark, tables_dir, METRIC_SAMPLES))


def metric_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics and missing-scrape counts per metric and instance."""
    prepare(spark)
    return monitoring.metric_hourly_rollup(read_table(spark, tables_dir, METRIC_SAMPLES))


def scrape_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed scrapes per metric series."""
    prepare(spark)
    return monitoring.scrape_gaps(read_table(spark, tables_dir, METRIC_SAMPLES))


def sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-traffic alert episodes per broker instance."""
    prepare(spark)
    return monitoring.sustained_alerts(read_table(spark, tables_dir, METRIC_SAMPLES))
