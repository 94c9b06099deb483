"""Boosted regression trees over binned features.

A tree grows level by level. For each level the rows are reduced to the weight
and weighted target per tree node, feature and bin; splits follow from these sums
alone. Rows in one partition are learned from in one task, so a fit is a single job
and several fits run side by side. Rows in more partitions stay where they are, and
each level is a job that brings back only the sums.

The first tree is taken whole; each later one learns the derivative of the
squared error and counts by the learning rate.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasMaxIter, HasPredictionCol, HasStepSize, HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bins of a feature.
BINS = 32
#: Most rows that are kept as one object.
ROWS_PER_PART = 1_000_000
#: Trees after which rows in several partitions are stored, so that their origin stays short.
TREES_PER_CHECKPOINT = 25

#: Per level the feature and the last left bin of each node.
Splits = list[tuple[np.ndarray, np.ndarray]]


def bin_edges(rows: DataFrame, columns: list[str]) -> list[list[float]]:
    """Where to cut each column: between all its values if they fit the bins, else at its quantiles."""
    shares = [n / BINS for n in range(1, BINS)]
    found = rows.agg(
        *[F.approx_count_distinct(c).alias(f"n_{c}") for c in columns],
        *[F.percentile_approx(c, shares).alias(f"q_{c}") for c in columns],
    ).first()
    few = [c for c in columns if found[f"n_{c}"] <= 2 * BINS]
    values = rows.agg(F.lit(0), *[F.sort_array(F.collect_set(c)).alias(c) for c in few]).first()
    edges = []
    for c in columns:
        if c in few and len(values[c]) <= BINS:
            inner = [(low + high) / 2 for low, high in zip(values[c], values[c][1:])]
        else:
            inner = sorted(set(found[f"q_{c}"] or []))
        edges.append([-np.inf, *(inner or [0.0]), np.inf])
    return edges


class Part(NamedTuple):
    """Training rows of one task: bin numbers per feature, what the next tree has to learn, and weights."""

    bins: np.ndarray
    target: np.ndarray
    weight: np.ndarray

    def nodes(self, splits: Splits) -> np.ndarray:
        """Each row's node below the splits of the levels so far."""
        node, row = np.zeros(len(self.target), np.intp), np.arange(len(self.target))
        for feature, cut in splits:
            node = 2 * node + (self.bins[feature[node], row] > cut[node])
        return node

    def sums(self, splits: Splits) -> np.ndarray:
        """Weight and weighted target per node, feature and bin; below the root of left children alone."""
        node = self.nodes(splits)
        counted = np.flatnonzero(node % 2 == 0)
        start, weight = node[counted] // 2 * BINS, self.weight[counted]
        weighted = weight * self.target[counted]
        size = max(1, 2 ** len(splits) // 2) * BINS
        found = np.empty((2, size // BINS, len(self.bins), BINS))
        for f, column in enumerate(self.bins):
            at = start + column[counted]
            found[0, :, f] = np.bincount(at, weight, size).reshape(-1, BINS)
            found[1, :, f] = np.bincount(at, weighted, size).reshape(-1, BINS)
        return found

    def after(self, splits: Splits, leaves: np.ndarray, first: bool) -> Part:
        """The same rows with what is left to learn: the derivative of the squared error."""
        target = (2 if first else 1) * self.target - 2 * leaves[self.nodes(splits)]
        return self._replace(target=target)


class SpreadParts:
    """The parts of many tasks, with the methods of one part: each level of a tree is a Spark job."""

    def __init__(self, parts: RDD, trees: int = 0):
        self.parts, self.trees = parts.persist(StorageLevel.MEMORY_AND_DISK), trees

    def sums(self, splits: Splits) -> np.ndarray:
        return self.parts.map(lambda part: part.sums(splits)).reduce(np.add)

    def after(self, splits: Splits, leaves: np.ndarray, first: bool) -> SpreadParts:
        later = SpreadParts(self.parts.map(lambda part: part.after(splits, leaves, first)), self.trees + 1)
        if later.trees % TREES_PER_CHECKPOINT == 0:
            later.parts.checkpoint()
        later.parts.count()
        self.parts.unpersist()
        return later


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the feature and last left bin that lower the squared error most, and both sides' mean targets.

    A node that no split improves sends all rows left.
    """
    left = np.cumsum(sums, axis=3)
    right = left[..., -1:] - left
    parted = (left[0] > 0) & (right[0] > 0)
    explained = [side[1] ** 2 / np.where(parted, side[0], 1) for side in (left, right)]
    whole = left[1, :, 0, -1] ** 2 / np.maximum(left[0, :, 0, -1], 1)
    gain = np.where(parted, explained[0] + explained[1] - whole[:, None, None], 0).reshape(len(whole), -1)
    best, node = gain.argmax(axis=1), np.arange(len(whole))
    feature, cut = np.divmod(best, BINS)
    cut[gain[node, best] <= 0] = BINS - 1
    weight, target = np.stack([left[:, node, feature, cut], right[:, node, feature, cut]], axis=2)
    return feature, cut, np.where(weight > 0, target / np.maximum(weight, 1), 0).ravel()


def boost(rows: Part | SpreadParts, trees: int, depth: int, rate: float) -> Iterator[tuple[Splits, np.ndarray]]:
    """Splits, level by level, and leaf values of each tree."""
    for tree in range(trees):
        splits = []
        for level in range(depth):
            sums = rows.sums(splits)
            if level:  # right children have what their parents have beside the left ones
                sums = np.stack([sums, parents - sums], axis=2).reshape(2, -1, *sums.shape[2:])
            parents = sums
            feature, cut, leaves = best_splits(sums)
            splits.append((feature, cut))
        leaves = leaves * (rate if tree else 1)
        yield splits, leaves
        rows = rows.after(splits, leaves, first=tree == 0)
    if isinstance(rows, SpreadParts):
        rows.parts.unpersist()


def as_part(batches: Iterable[pd.DataFrame], width: int) -> Part:
    """All rows of a task: ``width`` bin numbers, label and weight."""
    bins, numbers = [np.empty((width, 0), np.uint8)], [np.empty((2, 0))]
    for batch in batches:
        bins.append(batch.iloc[:, :width].to_numpy(np.uint8).T)
        numbers.append(batch.iloc[:, width:].to_numpy(np.float64).T)
    return Part(np.concatenate(bins, axis=1), *np.concatenate(numbers, axis=1))


class BoostedTrees(Estimator, HasInputCols, HasLabelCol, HasWeightCol, HasMaxIter, HasStepSize):
    """Learns from columns of bin numbers below :data:`BINS`."""

    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits in each tree", TypeConverters.toInt)

    def __init__(self, trees: int, depth: int, rate: float):
        super().__init__()
        self._set(maxIter=trees, maxDepth=depth, stepSize=rate, labelCol="label", weightCol="weight")

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        columns = self.getInputCols()
        width, settings = len(columns), (self.getMaxIter(), self.getMaxDepth(), self.getStepSize())
        rows = dataset.select(*columns, self.getLabelCol(), self.getWeightCol())

        def fitted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield pd.DataFrame({"tree": [pickle.dumps(t) for t in boost(as_part(batches, width), *settings)]})

        def packed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            part = as_part(batches, width)
            for start in range(0, len(part.target), ROWS_PER_PART):
                yield pd.DataFrame({"part": [pickle.dumps(Part(*(a[..., start : start + ROWS_PER_PART] for a in part)))]})

        if dataset.rdd.getNumPartitions() == 1:
            grown = [pickle.loads(row["tree"]) for row in rows.mapInPandas(fitted, "tree binary").collect()]
        else:
            parts = rows.mapInPandas(packed, "part binary").rdd.map(lambda row: pickle.loads(row["part"]))
            grown = list(boost(SpreadParts(parts), *settings))
        return BoostedTreesModel()._set(
            inputCols=columns,
            trees=len(grown),
            features=[int(f) for splits, _ in grown for feature, _ in splits for f in feature],
            bins=[int(b) for splits, _ in grown for _, cut in splits for b in cut],
            leaves=[float(v) for _, leaves in grown for v in leaves],
        )


class BoostedTreesModel(Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """The sum of the trees' leaves that a row of bin numbers falls into."""

    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    features = Param(Params._dummy(), "features", "feature of each split, tree by tree", TypeConverters.toListInt)
    bins = Param(Params._dummy(), "bins", "last bin that goes left at each split", TypeConverters.toListInt)
    leaves = Param(Params._dummy(), "leaves", "value of each leaf, tree by tree", TypeConverters.toListFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features, cuts, leaves = (
            np.array(self.getOrDefault(p)).reshape(self.getOrDefault(self.trees), -1)
            for p in (self.features, self.bins, self.leaves)
        )

        @F.pandas_udf("double")
        def predict(*columns: pd.Series) -> pd.Series:
            rows = np.stack([c.to_numpy(np.uint8) for c in columns])
            row, total = np.arange(rows.shape[1]), np.zeros(rows.shape[1])
            for feature, cut, values in zip(features, cuts, leaves):
                node = np.zeros(len(row), np.intp)
                while len(row) and node[0] < len(cut):
                    node = 2 * node + 1 + (rows[feature[node], row] > cut[node])
                total += values[node - len(cut)]
            return pd.Series(total)

        return dataset.withColumn(self.getPredictionCol(), predict(*self.getInputCols()))
