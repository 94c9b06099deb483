"""Nearest neighbours through learned partitions.

A bounded sample of the vectors gives a neighbour graph. The graph is cut into
equally large parts with few neighbours apart, and a softmax classifier learns
to tell from a vector where its neighbours are. Every row is then stored under
its most probable part; a query goes to as many of its most probable parts as
the sample needed for the wanted recall, and all candidates there are ranked by
their exact distance.

Large parts, and many queries for one part, are dealt out over blocks, so a task
holds a bounded number of vectors even if a third of all rows are alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtrace.llm.texts import read_table


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    out = np.empty((len(vectors), k), int)
    for at in range(0, len(vectors), 512):
        far = _squares(vectors[at : at + 512], vectors)
        far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
        out[at : at + 512] = np.argpartition(far, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 15, slack: float = 1.1) -> np.ndarray:
    """Part numbers of at most ``slack`` times the mean size, with neighbours kept together.

    Rows start with the nearest of ``parts`` spread-out rows that has room, then
    move again and again to the part that holds most of their neighbours.
    """
    random = np.random.default_rng(3)
    size = int(np.ceil(slack * len(vectors) / parts))
    centres = vectors[random.choice(len(vectors), parts, replace=False)]
    for _ in range(5):
        nearest = _squares(vectors, centres).argmin(1)
        centres = np.stack([vectors[nearest == p].mean(0) if (nearest == p).any() else centres[p] for p in range(parts)])
    wish = -_squares(vectors, centres)
    for turn in range(rounds + 1):
        if turn:
            votes = np.zeros((len(vectors), parts))
            np.add.at(votes, (np.arange(len(vectors))[:, None], part[graph]), 1.0)
            np.add.at(votes, (graph, part[:, None]), 1.0)
            wish = votes + 1e-3 * np.eye(parts)[part]
        ranked = np.argsort(-wish, axis=1)
        sure = np.take_along_axis(wish, ranked[:, :2], 1)
        room, part = np.full(parts, size), np.zeros(len(vectors), int)
        for row in np.argsort(sure[:, 1] - sure[:, 0], kind="stable"):
            part[row] = next(p for p in ranked[row] if room[p])
            room[part[row]] -= 1
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier over parts, and how many parts a query should visit."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Part numbers by falling probability."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")


def train_router(vectors: np.ndarray, parts: int, recall: float = 0.95, k: int = 10, steps: int = 400) -> Router:
    """Learn the parts of the sample's graph; ``visits`` reaches ``recall`` of the sample's neighbours."""
    vectors = vectors.astype(np.float64)
    k = min(k, len(vectors) - 1)
    if parts < 2 or k < 1:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1), 1)
    graph = neighbour_graph(vectors, k)
    part = balanced_parts(graph, vectors, parts)
    target = np.zeros((len(vectors), parts))
    np.add.at(target, (np.arange(len(vectors))[:, None], part[graph]), 0.5 / k)
    target[np.arange(len(vectors)), part] += 0.5
    scale = vectors.std() or 1.0
    x = vectors / scale
    weights, bias = np.zeros((x.shape[1], parts)), np.zeros(parts)
    speed = [np.zeros_like(weights), np.zeros_like(bias)]
    for _ in range(steps):
        scores = x @ weights + bias
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        wrong = (chance - target) / len(x)
        for value, move, gradient in ((weights, speed[0], x.T @ wrong), (bias, speed[1], wrong.sum(0))):
            move *= 0.9
            move -= gradient
            value += move
    router = Router(weights / scale, bias, parts)
    order = router.order(vectors)
    home = order[:, 0]  # where rows are stored
    place = np.argsort(order, axis=1)
    needed = np.sort(np.take_along_axis(place, home[graph], 1).ravel())
    visits = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1
    return Router(router.weights, router.bias, visits)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of rows that can be compared.

    Left out are null and all-zero vectors, those with a null or non-finite
    component, and those of another length than most have.
    """
    v = F.col("vector")
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<float>").alias("vector")).where(
        v.isNotNull()
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0)
    )
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def nearest(
    table: DataFrame,
    queries: DataFrame,
    k: int = 10,
    sample_rows: int = 8_000,
    parts: int = 32,
    block_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each row of ``queries``, by Euclidean distance.

    Both have ``id`` and ``vector`` as :func:`usable_vectors` gives them. A row
    is no candidate for the query of its own id. Returns ``query_id``, ``rank``
    from 1, ``id`` and ``score``; ties go to the smaller id. The router is fitted
    on at most ``sample_rows`` rows chosen by a hash; every row is indexed. A
    query visits more parts when the chosen ones hold too few candidates.
    """
    sample = table.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toPandas()["vector"]
    schema = "query_id long, id long, score double"
    if sample.empty:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    router = train_router(np.stack(sample), min(parts, len(sample) // 50))

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(router.order(np.stack(vectors))[:, 0] if len(vectors) else [], dtype="int32")

    stored = table.select("id", "vector", home("vector").alias("part")).checkpoint()
    sizes = np.zeros(len(router.bias), int)
    for row in stored.groupBy("part").count().collect():  # one row per part
        sizes[row["part"]] = row["count"]

    @F.pandas_udf("array<int>")
    def route(vectors: pd.Series) -> pd.Series:
        order = router.order(np.stack(vectors)) if len(vectors) else np.empty((0, 1), int)
        enough = (np.cumsum(sizes[order], axis=1) - sizes[order] <= k).sum(1)
        return pd.Series([row[: max(router.visits, n)].tolist() for row, n in zip(order, enough)])

    routed = queries.select(
        F.col("id").alias("query_id"), F.col("vector").alias("point"), F.explode(route("vector")).alias("part")
    ).checkpoint()
    load = routed.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias("query_blocks"))
    blocks = stored.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias("row_blocks")).join(load, "part")

    def dealt(rows: DataFrame, id_column: str, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, repeated for every block of the other."""
        return (
            rows.join(F.broadcast(blocks), "part")  # one row per part
            .withColumn(own, F.pmod(F.xxhash64(id_column), F.col(own)))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        )

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("id")
            ids, rows = held["id"].to_numpy(), np.stack(held["vector"]).astype(np.float64)
            for at in range(0, len(asked), 256):
                part = asked.iloc[at : at + 256]
                points = np.stack(part["point"]).astype(np.float64)
                rough = _squares(points, rows)
                for query, point, far in zip(part["query_id"], points, rough):
                    far[ids == query] = np.inf
                    last = min(k, len(far)) - 1
                    # Rounding in the product form is far below this margin.
                    limit = np.partition(far, last)[last] + 1e-9 * (1 + (point**2).sum())
                    near = np.flatnonzero((far <= limit) & np.isfinite(far))
                    exact = np.sqrt(((rows[near] - point) ** 2).sum(1))
                    best = np.lexsort((ids[near], exact))[:k]
                    found.append(pd.DataFrame({"query_id": query, "id": ids[near][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["part", "row_blocks", "query_blocks"]
    asked = dealt(routed, "query_id", "query_blocks", "row_blocks").groupBy(*keys)
    held = dealt(stored, "id", "row_blocks", "query_blocks").groupBy(*keys)
    found = asked.cogroup(held).applyInPandas(search, schema)
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every row whose id is divisible by 100, searched among all rows."""
    table = usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return nearest(table, table.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")
