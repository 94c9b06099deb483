"""Naming landed sources as catalog tables, idempotently.

Text sources (CSV timetables and station lists) are declared with a header
and no type inference, so every field stays text exactly as written: stop
ids keep their leading zeros and clocks past 23:59:59 stay clocks. Columns
are matched by header name, never by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Source:
    name: str
    path: str
    format: str = "parquet"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_sources(spark: SparkSession, sources: list[Source], database: str) -> DataFrame:
    """Create each table if it does not exist yet; one row per table with its size."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for s in sources:
        if s.format == "csv":
            options = f"OPTIONS (path {_quote(s.path)}, header 'true', inferSchema 'false')"
        else:
            options = f"LOCATION {_quote(s.path)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{s.name}` USING {s.format} {options}")
    parts = []
    for s in sources:
        table = spark.table(f"`{database}`.`{s.name}`")
        parts.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(s.name).alias("table_name"), "row_count", F.lit(len(table.columns)).alias("column_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
