"""Data-quality views of the ping log: defect counts and a column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.functions import sql_fragments as _q
from railtrace.functions.parsing import WHOLE_NUMBER, whole_number

#: Ingestion more than this many seconds after the vehicle's clock counts as late.
LATE_AFTER_SECONDS = 3600


def ping_quality_report(pings: DataFrame) -> DataFrame:
    """Defect counts per service date, including exact repeated rows.

    Exact repeats need a distinct over whole rows. Rows are first grouped by
    all their columns (map-side combined, so copies collapse early) and the
    defect flags are summed, weighted by copies, in a second aggregation on
    the date alone.
    """
    seq_text = F.col("current_stop_sequence")
    vt_text = F.col("vehicle_timestamp_str")
    vt = whole_number(vt_text, "bigint")
    flags = {
        "no_trip": F.col("trip_id").isNull(),
        "bad_sequence": seq_text.isNotNull() & whole_number(seq_text).isNull(),
        "null_vehicle_time": vt_text.isNull(),
        "bad_vehicle_time": vt_text.isNotNull() & ~F.trim(vt_text).rlike(WHOLE_NUMBER),
        "late_rows": F.unix_micros("processing_timestamp") / 1e6 - vt.cast("double") > LATE_AFTER_SECONDS,
    }
    copies = pings.groupBy(*pings.columns).agg(F.count(F.lit(1)).alias("_copies"))
    weighted = [
        F.sum(F.when(cond, F.col("_copies")).otherwise(F.lit(0))).cast("bigint").alias(name)
        for name, cond in flags.items()
    ]
    return copies.groupBy("start_date").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        *weighted,
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
    )


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return "text"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(data_type, T.NumericType):
        return "numeric"
    return "other"


def profile_table(df: DataFrame, exact_distinct: bool = True, rsd: float = 0.01) -> DataFrame:
    """One row per column: rows, nulls, distinct values, range, mean and deviation.

    Counts, ranges and moments come from one wide global aggregation (partial
    per task, one row out). Exact distinct counts need one dedupe per column:
    values are unpivoted to (column, value) pairs and deduplicated by a
    single shuffle, where map-side combining collapses repeats first. With
    ``exact_distinct=False`` the distinct counts are HyperLogLog estimates
    (relative error ``rsd``) taken in the same wide aggregation, so the
    profile costs one pass and no shuffle of values.
    """
    fields = [(f.name, f.dataType.simpleString(), _kind(f.dataType)) for f in df.schema.fields]
    aggs = []
    for name, _, kind in fields:
        c = F.col(name)
        aggs += [F.count(F.lit(1)).alias(f"{name}__rows"), F.count_if(c.isNull()).alias(f"{name}__nulls")]
        if not exact_distinct:
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"{name}__distinct"))
        if kind == "text":
            aggs += [F.min(c).alias(f"{name}__min_text"), F.max(c).alias(f"{name}__max_text")]
        elif kind == "numeric":
            x = c.cast("double")
            aggs += [
                F.min(x).alias(f"{name}__min_num"),
                F.max(x).alias(f"{name}__max_num"),
                F.avg(x).alias(f"{name}__mean"),
                F.stddev_samp(x).alias(f"{name}__stddev"),
            ]
        elif kind == "timestamp":
            x = F.unix_micros(c) / 1e6
            aggs += [F.min(x).alias(f"{name}__min_num"), F.max(x).alias(f"{name}__max_num")]
    wide = df.agg(*aggs)

    def field(name: str, part: str, type_name: str) -> F.Column:
        have = f"{name}__{part}" in wide.columns
        return (F.col(f"{name}__{part}") if have else F.lit(None)).cast(type_name).alias(part)

    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(type_name).alias("data_type"),
                field(name, "rows", "bigint"),
                field(name, "nulls", "bigint"),
                field(name, "distinct", "bigint"),
                field(name, "min_text", "string"),
                field(name, "max_text", "string"),
                field(name, "min_num", "double"),
                field(name, "max_num", "double"),
                field(name, "mean", "double"),
                field(name, "stddev", "double"),
            )
            for name, type_name, _ in fields
        ]
    )
    summary = wide.select(F.inline(per_column))
    columns = ["column_name", "data_type", "rows", "nulls", "distinct", "min_text", "max_text"]
    columns += ["min_num", "max_num", "mean", "stddev"]
    if not exact_distinct:
        return summary.select(*columns)

    # Distinct values: one (column, value) pair per non-null value, as a number
    # for numbers and timestamps (epoch microseconds) and as text otherwise.
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                (
                    F.lit(None).cast("string")
                    if kind in ("timestamp", "numeric")
                    else F.hex(name)
                    if type_name == "binary"
                    else F.col(name).cast("string")
                ).alias("s"),
                (
                    F.unix_micros(F.col(name)).cast("double")
                    if kind == "timestamp"
                    else F.col(name).cast("double")
                    if kind == "numeric"
                    else F.lit(None).cast("double")
                ).alias("n"),
                F.col(name).isNull().alias("is_null"),
            )
            for name, type_name, kind in fields
        ]
    )
    distinct = (
        df.select(F.inline(pairs))
        .where(~F.col("is_null"))
        .groupBy("column_name", "s", "n")
        .agg(F.lit(1).alias("_one"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct"))
    )
    return (
        summary.drop("distinct")
        .join(distinct, "column_name", "left")
        .withColumn("distinct", F.coalesce(F.col("distinct"), F.lit(0)))
        .select(*columns)
    )


# Equivalent statement of the defect report, in DuckDB SQL, for tests.
PING_QUALITY_REPORT_SQL = f"""WITH {_q.PINGS_CTE},
d AS (SELECT DISTINCT * FROM vehicle_positions)
SELECT p.start_date, count(*) AS rows,
       count(*) FILTER (WHERE trip_id IS NULL) AS no_trip,
       count(*) FILTER (WHERE current_stop_sequence IS NOT NULL AND seq IS NULL) AS bad_sequence,
       count(*) FILTER (WHERE vehicle_timestamp_str IS NULL) AS null_vehicle_time,
       count(*) FILTER (WHERE vehicle_timestamp_str IS NOT NULL AND vt IS NULL) AS bad_vehicle_time,
       count(*) FILTER (WHERE epoch_us(processing_timestamp) - vt * 1000000 > 3600000000) AS late_rows,
       count(*) - (SELECT count(*) FROM d WHERE d.start_date IS NOT DISTINCT FROM p.start_date) AS exact_repeats
FROM pings p
GROUP BY p.start_date"""
