"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Every anchor is scored against all rows by exact integer inner products. They
come from float32 matrix products, the fastest there are: component matrices are
reduced modulo a few small primes, so that no product leaves the range in which
float32 is exact, and the signed scores are put together again by the Chinese
remainder theorem.

Anchors and rows are dealt out over blocks, so a task holds a bounded part of
both whatever a label's share of the rows is. A first pass finds each anchor's
positives, a second one the best rows in the score window below each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtrace.llm.centroids import whole_vector
from railtrace.llm.texts import read_table


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def choose_primes(size: int, largest_score: int) -> list[int]:
    """Odd primes whose product exceeds twice ``largest_score``, small enough for vectors of ``size`` components.

    Residues lie between -p/2 and p/2. With ``size * p**2 < 2**25`` sums of their
    products stay exact in float32, and so does the quotient that reduces them.
    """
    primes: list[int] = []
    product, candidate = 1, int((2**25 / max(size, 1)) ** 0.5)
    while product <= 2 * largest_score:
        while not _is_prime(candidate):
            candidate -= 1
        if candidate < 3:
            raise ValueError("vectors have too many components for exact float32 products")
        primes.append(candidate)
        product *= candidate
        candidate -= 1
    return primes or [3]


def _reduce(x: np.ndarray, p: int) -> np.ndarray:
    """The residue of whole numbers in float32 that is nearest to zero."""
    return x - np.float32(p) * np.rint(x / np.float32(p))


class ResidueMatrix:
    """Rows of whole numbers as one float32 matrix per prime."""

    def __init__(self, rows: np.ndarray, primes: list[int]):
        self.primes = primes
        self.parts = [((rows + p // 2) % p - p // 2).astype(np.float32) for p in primes]

    def scores(self, others: ResidueMatrix, mine: slice, theirs: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Exact inner products of own rows ``mine`` with rows ``theirs`` of ``others``.

        Digits in the mixed radix of the primes also lie around zero, so the sum
        of digit times radix is the signed score itself.
        """
        digits: list[np.ndarray] = []
        for p, own, other in zip(self.primes, self.parts, others.parts):
            rest = _reduce(own[mine] @ other[theirs].T, p)
            for q, digit in zip(self.primes, digits):
                inverse = pow(q, -1, p)
                rest = _reduce((rest - digit) * np.float32(inverse - p if 2 * inverse > p else inverse), p)
            digits.append(rest)
        total, radix = digits[0].astype(np.int64), 1
        for q, digit in zip(self.primes, digits[1:]):
            radix *= q
            if radix < 1 << 63:  # beyond that all digits are zero
                total += digit.astype(np.int64) * radix
        return total


def _strips(count: int, at_once: int = 256) -> Iterator[slice]:
    for at in range(0, count, at_once):
        yield slice(at, min(count, at + at_once))


def _firsts(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of each group's first ``most`` entries by falling score, then id."""
    order = np.lexsort((ids, -score, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < most]


def _vectors(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["vector"].to_numpy()).astype(np.int64)


def positives_in_block(asked: pd.DataFrame, held: pd.DataFrame, primes: list[int], most: int) -> pd.DataFrame:
    """Each anchor's ``most`` best rows of its own label in one block."""
    found = []
    for label, anchors in asked.groupby("label"):
        rows = held[held["label"] == label]
        if len(rows):
            ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
            left, right = ResidueMatrix(_vectors(anchors), primes), ResidueMatrix(_vectors(rows), primes)
            for strip in _strips(len(anchors)):
                scores = left.scores(right, strip)
                which, row = np.nonzero(own[strip, None] != ids)
                score = scores[which, row]
                if len(ids) > 4 * most:  # leave out what can't be among the first, ties kept
                    bar = np.partition(scores, len(ids) - most - 1, axis=1)[:, len(ids) - most - 1]
                    which, row, score = (a[score >= bar[which]] for a in (which, row, score))
                first = _firsts(which, score, ids[row], most)
                found.append(
                    pd.DataFrame({"anchor_id": own[strip][which[first]], "id": ids[row[first]], "score": score[first]})
                )
    return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "id": [], "score": []})


def _share(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` hundredths of whole scores, rounded up or down, without leaving 64 bits."""
    hundreds, rest = np.divmod(scores, 100)
    return percent * hundreds + (-(-percent * rest // 100) if up else percent * rest // 100)


def negatives_in_block(
    asked: pd.DataFrame, held: pd.DataFrame, primes: list[int], most: int, window: tuple[int, int]
) -> pd.DataFrame:
    """For each anchor's ``positives`` the ``most`` best rows of other labels in their score windows, in one block."""
    found = []
    if len(asked) and len(held):
        ids, labels = held["id"].to_numpy(), held["label"].to_numpy()
        left, right = ResidueMatrix(_vectors(asked), primes), ResidueMatrix(_vectors(held), primes)
        for strip in _strips(len(asked)):
            part = asked.iloc[strip]
            scores = left.scores(right, strip)
            allowed = part["label"].to_numpy()[:, None] != labels
            for turn in range(part["positives"].map(len).max()):
                # An anchor with fewer positives gets an empty window.
                pairs = [(p[turn]["id"], p[turn]["score"], True) if turn < len(p) else (0, 0, False) for p in part["positives"]]
                positive, against, there = map(np.array, zip(*pairs))
                low, high = _share(against, window[0], up=True), _share(against, window[1], up=False)
                inside = allowed & (scores >= low[:, None]) & (scores <= high[:, None]) & there[:, None]
                which, row = np.nonzero(inside)
                first = _firsts(which, scores[which, row], ids[row], most)
                which, row = which[first], row[first]
                columns = {
                    "anchor_id": part["id"].to_numpy()[which],
                    "positive_id": positive[which],
                    "positive_score": against[which],
                    "id": ids[row],
                    "score": scores[which, row],
                }
                found.append(pd.DataFrame(columns))
    return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score", "id", "score"])


def _in_blocks(asked: DataFrame, held: DataFrame, search, schema: str, asked_rows: int, held_rows: int) -> DataFrame:
    """Run ``search`` on every block of anchors with every block of rows.

    Rows are dealt out in turn, so blocks are equally large. There are at least
    as many blocks of rows as shuffle partitions, which keeps all tasks busy.
    Block numbers are of one type on both sides: equal numbers of different
    types hash differently, and their blocks would not meet.
    """
    tasks = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked_blocks = -(-asked.count() // asked_rows) or 1
    held_blocks = max(-(-held.count() // held_rows), tasks)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        turn = (F.monotonically_increasing_id() % blocks).cast("int")
        return rows.withColumn(own, turn).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    keys = ["held_block", "asked_block"]
    asked = dealt(asked, "asked_block", asked_blocks, "held_block", held_blocks).groupBy(*keys)
    held = dealt(held, "held_block", held_blocks, "asked_block", asked_blocks).groupBy(*keys)
    return asked.cogroup(held).applyInPandas(search, schema)


def mine(
    rows: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    block_rows: int = 10_000,
) -> DataFrame:
    """Negatives for the rows of ``rows`` that satisfy the condition ``anchors``.

    ``rows`` has ``id``, ``label`` and whole-number ``vector``, all of one
    length. An anchor's positives are the ``positives`` other rows of its label
    with the highest inner products; for each, the ``negatives`` best rows of
    other labels are returned whose score lies between the ``window`` percents
    of the positive's. Ties go to the smaller id. Rows with a null in any of the
    three take no part; of rows that repeat an id, the one with the smallest
    label and vector counts. Positives without a negative in their window, and
    anchors that are alone with their label, give no rows.
    """
    rows = (
        rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
        .groupBy(F.col("id").cast("long").alias("id"))
        .agg(F.min(F.struct("label", "vector")).alias("kept"))
        .select("id", "kept.label", "kept.vector")
        .checkpoint()
    )
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    size, largest = rows.agg(F.max(F.size("vector")), F.max(norm)).first()
    primes = choose_primes(size or 1, largest or 0)
    asked = rows.where(anchors).checkpoint()

    def near(anchors: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return positives_in_block(anchors, held, primes, positives)

    def hard(anchors: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return negatives_in_block(anchors, held, primes, negatives, window)

    def ranked(found: DataFrame, most: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    found = _in_blocks(asked, rows, near, "anchor_id long, id long, score long", block_rows, block_rows)
    chosen = ranked(found, positives, "anchor_id").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives")  # a handful per anchor
    )
    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    found = _in_blocks(asked.join(chosen, "id").checkpoint(), rows, hard, schema, block_rows, block_rows)
    return ranked(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, searched among all rows.

    Every seventh row carries the next label, so that labels are not simply the
    clusters that the embeddings form. Vectors of another length than most have,
    or that :func:`railtrace.llm.centroids.whole_vector` can't use, take no part.
    """
    table = read_table(spark, tables_dir, "embeddings")
    length = table.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = whole_vector(F.col("embedding"), length["n"] if length else 0)
    return mine(table.select(F.col("vec_id").alias("id"), shifted.alias("label"), vector.alias("vector")), "id % 50 = 0")
