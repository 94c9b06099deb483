"""Exact k-means over integer vectors, with few distances per vector.

The nearest centroid is found by the equal-average equal-variance search.
Centroids are sorted by the sum of their components, and a vector scans outward
from its own sum. Two inequalities spare it most distances: vectors whose means
or whose deviations from the mean are far apart cannot be near. What remains is
compared exactly, in integers, so results never depend on rounding or on how
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.llm.texts import read_table

#: Larger components could give distances beyond 64 bits.
LARGEST = 1 << 26


def whole_vector(vector: Column, size: int, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null unless there are ``size`` of them, all finite.

    Vectors with a component beyond :data:`LARGEST` give null as well.
    """
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.when((F.size(vector) == size) & usable, whole.cast("array<int>"))


class CentroidSearch:
    """Finds nearest centroids; ties go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.size = centroids.shape[1]
        sums = centroids.sum(1)
        self.number = np.argsort(sums, kind="stable")
        self.centroids = centroids[self.number]
        self.sums = sums[self.number]
        self.spread = self._spread(self.centroids, self.sums)

    def _spread(self, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Distance of each row from its own mean in all components."""
        return np.sqrt(np.maximum((rows.astype(np.float64) ** 2).sum(1) - sums.astype(np.float64) ** 2 / self.size, 0))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centroid number and squared distance of each row."""
        sums = rows.sum(1)
        spread = self._spread(rows, sums)
        above = np.searchsorted(self.sums, sums)  # next centroid to look at on each side
        below = above - 1
        best = np.full(len(rows), np.iinfo(np.int64).max)
        number = np.full(len(rows), len(self.sums))
        left = np.arange(len(rows))
        last = len(self.sums) - 1
        while len(left):
            up, down = above[left], below[left]
            far_up = np.where(up <= last, np.abs(self.sums[np.minimum(up, last)] - sums[left]), np.inf)
            far_down = np.where(down >= 0, np.abs(self.sums[np.maximum(down, 0)] - sums[left]), np.inf)
            upward = far_up <= far_down
            at = np.where(upward, up, down)
            means = np.minimum(far_up, far_down) ** 2 / self.size
            # Rounding is far below this margin, so no centroid that ties is rejected.
            limit = best[left] * (1 + 1e-9) + 1e-3
            going = means <= limit  # all further centroids have means even further away
            left, at, upward, means, limit = (a[going] for a in (left, at, upward, means, limit))
            above[left[upward]] += 1
            below[left[~upward]] -= 1
            close = means + (self.spread[at] - spread[left]) ** 2 <= limit + 1e-9 * spread[left] ** 2
            which, centre = left[close], at[close]
            distance = ((rows[which] - self.centroids[centre]) ** 2).sum(1)
            better = (distance < best[which]) | ((distance == best[which]) & (self.number[centre] < number[which]))
            best[which[better]] = distance[better]
            number[which[better]] = self.number[centre[better]]
        return number, best


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members and component sums of every cluster. Each task sends one row per cluster at most."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = CentroidSearch(centroids)
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if len(batch):
                rows = _stacked(batch["vector"])
                number, _ = search.nearest(rows)
                counts += np.bincount(number, minlength=len(centroids))
                np.add.at(sums, number, rows)
        used = np.flatnonzero(counts)
        if len(used):
            yield pd.DataFrame({"cluster": used, "members": counts[used], "total": list(sums[used])})

    parts = vectors.select("vector").mapInPandas(run, "cluster int, members long, total array<long>")
    totals = [F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(centroids.shape[1])]
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for row in parts.groupBy("cluster").agg(F.sum("members"), *totals).collect():  # one row per cluster
        counts[row[0]], sums[row[0]] = row[1], row[2:]
    return counts, sums


def fit(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: str = "2:") -> np.ndarray:
    """Centroids after ``rounds`` rounds over ``id`` and integer ``vector``.

    They start as the ``k`` vectors whose ids, after ``seed``, have the smallest
    SHA-256 hashes; vectors of one id come in order of their components, and
    rows without an id come last. Every round replaces a centroid that has
    vectors by their mean, rounded down. With fewer than ``k`` vectors there are
    as many centroids as vectors.
    """
    order = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds if first else 0):
        counts, sums = cluster_sums(vectors, centroids)
        full = counts > 0
        centroids[full] = sums[full] // counts[full, None]
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of every vector."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                number, distance = CentroidSearch(centroids).nearest(_stacked(batch["vector"]))
                yield pd.DataFrame({"id": batch["id"], "cluster": number, "distance": distance})

    return vectors.select("id", "vector").mapInPandas(run, "id long, cluster int, distance long")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in 40 clusters: each vector's cluster and distance, and the inertia of its cluster and of all.

    ``centroid_sha256`` names the exact final centroid. Vectors that
    :func:`whole_vector` can't use take no part.
    """
    table = read_table(spark, tables_dir, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), whole_vector(F.col("embedding"), 64).alias("vector"))
    vectors = vectors.where("vector IS NOT NULL").checkpoint()
    centroids = fit(vectors)
    assigned = assign(vectors, centroids).checkpoint()
    spread = {row[0]: row[1] for row in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [
        (c, spread[c], sum(spread.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for c in sorted(spread)
    ]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(  # one row per cluster
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
