"""Global positions and exact quantiles without funnelling rows into one task.

Both helpers sort with a range-partitioned shuffle, cut lineage with a
reliable checkpoint (so every later step sees the same partitions), and turn
per-partition row counts into offsets. Only one row per partition ever meets
in a single place, which a cluster bounds by its partition count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.session import storage_root


def _sorted_with_offsets(df: DataFrame, order: list[Column], weight: Column) -> DataFrame:
    """Rows in global order with ``_before``: the total ``weight`` of all earlier rows."""
    storage_root(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), weight.cast("long").alias("_w"))
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy("_part").agg(F.sum("_w").alias("_part_w"))
    offsets = per_part.select(
        "_part",
        (F.sum("_part_w").over(Window.orderBy("_part")) - F.col("_part_w")).alias("_offset"),
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("_before", F.col("_offset") + F.coalesce(F.sum("_w").over(within), F.lit(0)))
        .drop("_offset")
    )


def dense_codes(keys: DataFrame, key: str, code: str) -> DataFrame:
    """Code each distinct non-null ``key`` as its 0-based rank in ascending order.

    Strings compare by code point (UTF-8 byte order), so ``T1, T10, T2`` get
    0, 1, 2.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ranked = _sorted_with_offsets(distinct, [F.col(key).asc()], F.lit(1))
    return ranked.select(key, F.col("_before").cast("int").alias(code))


def exact_quantiles(df: DataFrame, column: str, probabilities: list[float]) -> tuple[int, list[float | None]]:
    """Exact quantiles of the non-null values, interpolated at position p(n-1).

    Values are reduced to (value, count) pairs first, ordered, and the order
    statistics needed are located by their cumulative counts. Returns the
    number of values and one quantile per probability (None when empty).
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    located = _sorted_with_offsets(counts, [F.col(column).asc()], F.col("_n"))
    located = located.select(column, "_n", "_before")
    total = located.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return 0, [None for _ in probabilities]
    wanted = sorted({i for p in probabilities for i in (math.floor(p * (total - 1)), math.ceil(p * (total - 1)))})
    picks = F.array(*[F.lit(i) for i in wanted])
    hits = located.where(
        F.exists(picks, lambda i: (i >= F.col("_before")) & (i < F.col("_before") + F.col("_n")))
    ).collect()
    value_at = {}
    for row in hits:
        for i in wanted:
            if row["_before"] <= i < row["_before"] + row["_n"]:
                value_at[i] = float(row[column])
    out = []
    for p in probabilities:
        pos = p * (total - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        out.append(value_at[lo] + (pos - lo) * (value_at[hi] - value_at[lo]))
    return int(total), out
