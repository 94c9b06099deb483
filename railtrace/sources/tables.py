"""Reading the landed source tables.

Sources live as one Parquet dataset per table below a folder. Readers select
only the columns a job needs, so the scan's ``ReadSchema`` stays narrow and
filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The tables a deployment lands, by name.
PING_LOG = "vehicle_positions"
TIMETABLE = "stop_times"
STATIONS = "stops"
FEED_MESSAGES = "feed_messages"
FEED_SNAPSHOTS = "feed_snapshots"
LINE_POLLS = "line_polls"
TIMETABLE_ARCHIVES = "timetable_archives"
METRIC_SAMPLES = "metric_samples"
PREDICTION_REQUESTS = "prediction_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed source table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_text_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A header CSV (such as a timetable's ``stop_times.txt``) with every field kept as text.

    No type inference: stop ids keep leading zeros and clocks past 23:59:59
    stay clocks. Columns are picked by header name, so their order in the
    file does not matter.
    """
    df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return df.select(*columns) if columns else df


def table_query(spark: SparkSession, name_or_sql: str) -> DataFrame:
    """A catalog table by name, or the result of a SQL statement; rows stay distributed."""
    text = name_or_sql.strip()
    if " " in text or "\n" in text:
        return spark.sql(text)
    return spark.table(text)
