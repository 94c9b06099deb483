"""Neighbours and running counts along time series, without one task per series.

A window partitioned by series alone puts a whole series in one task, and
one busy series can hold a large share of all samples. These helpers
partition by (series, time bucket) instead and stitch bucket edges together
with a per-bucket summary, which holds one row per bucket and is small
enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _bucket(ts: str, bucket_seconds: int) -> F.Column:
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(bucket_seconds)).cast("long")


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    carry: Sequence[str] = (),
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Adds ``_bucket``, ``_prev_ts``, ``_next_ts`` and ``_prev_<c>`` for each carried column.

    Neighbours are the previous and next rows of the same series by ``ts``
    (``ts`` must be unique within a series); null at the series' ends.
    """
    keys = list(keys)
    df = df.withColumn("_bucket", _bucket(ts, bucket_seconds))
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    inner = df.select(
        "*",
        F.lag(ts).over(w).alias("_in_prev_ts"),
        F.lead(ts).over(w).alias("_in_next_ts"),
        *[F.lag(c).over(w).alias(f"_in_prev_{c}") for c in carry],
    )
    summary = df.groupBy(*keys, "_bucket").agg(
        F.min(ts).alias("_first_ts"),
        F.max(ts).alias("_last_ts"),
        *[F.max_by(c, ts).alias(f"_last_{c}") for c in carry],
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    edges = summary.select(
        *keys,
        "_bucket",
        F.lag("_last_ts").over(across).alias("_edge_prev_ts"),
        F.lead("_first_ts").over(across).alias("_edge_next_ts"),
        *[F.lag(f"_last_{c}").over(across).alias(f"_edge_prev_{c}") for c in carry],
    )
    joined = inner.join(edges, [*keys, "_bucket"], "left")
    first_in_bucket = F.col("_in_prev_ts").isNull()
    out = joined.select(
        *df.columns,
        F.coalesce("_in_prev_ts", "_edge_prev_ts").alias("_prev_ts"),
        F.coalesce("_in_next_ts", "_edge_next_ts").alias("_next_ts"),
        *[
            F.when(first_in_bucket, F.col(f"_edge_prev_{c}")).otherwise(F.col(f"_in_prev_{c}")).alias(f"_prev_{c}")
            for c in carry
        ],
    )
    return out


def with_running_count(df: DataFrame, keys: Sequence[str], ts: str, flag: str, name: str) -> DataFrame:
    """Adds ``name``: flagged rows of the series up to and including this row.

    ``df`` must carry ``_bucket`` (see :func:`with_neighbours`).
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, "_bucket").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = df.groupBy(*keys, "_bucket").agg(F.count_if(F.col(flag)).alias("_flags"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = per_bucket.select(
        *keys, "_bucket", (F.sum("_flags").over(earlier) - F.col("_flags")).alias("_flag_offset")
    )
    counted = df.withColumn("_in_count", F.count_if(F.col(flag)).over(within))
    return (
        counted.join(offsets, [*keys, "_bucket"], "left")
        .withColumn(name, F.col("_flag_offset") + F.col("_in_count"))
        .drop("_flag_offset", "_in_count")
    )
