"""Jobs over downloaded timetable archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtrace.operators import editions
from railtrace.operators.timetable import typed_stop_times
from railtrace.session import home_folder, prepare
from railtrace.sources.archives import FAILURES, unpack_timetables
from railtrace.sources.tables import TIMETABLE_ARCHIVES, read_table


def timetable_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land stop times and stations of every readable archive; report what landed and what could not be read."""
    prepare(spark)
    return unpack_timetables(read_table(spark, tables_dir, TIMETABLE_ARCHIVES), home_folder(spark, tables_dir, "timetable_unpack"))


def timetable_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that each timetable edition adds, removes, retimes or reroutes."""
    prepare(spark)
    folder = home_folder(spark, tables_dir, "timetable_changes")
    archives = read_table(spark, tables_dir, TIMETABLE_ARCHIVES)
    unpack_timetables(archives, folder)
    readable = archives.select("archive_id", "line", "fetched_at").join(
        spark.read.parquet(f"{folder}/{FAILURES}"), "archive_id", "left_anti"
    )
    times = spark.read.parquet(f"{folder}/stop_times")
    return editions.timetable_changes(readable, typed_stop_times(times, "archive_id"))
