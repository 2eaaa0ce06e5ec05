"""Split a forest's predictions into the parts that two groups of features add.

The mean prediction with one group taken from a row and the other from every training row looks like work
for each pair of rows. But a leaf asks each group on its own, so it is enough to know what share of the training
rows passes each leaf's tests of either group. These shares take one pass, and each row then meets the leaves alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: tests of nodes by rows that a task makes at a time
TESTS_AT_ONCE = 1 << 24


@dataclass(frozen=True)
class Forest:
    """All nodes of a forest by depth. A root has no parent (-1); each other node has the test that leads to it."""

    parent: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    is_left: np.ndarray
    levels: list[int]
    leaves: np.ndarray
    values: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> Forest:
        """Read the trees of a pipeline that was saved with one forest in it."""
        node, split = "nodeData", "nodeData.split"
        rows = spark.read.parquet(f"{model_path}/stages/*/data").select(
            "treeID", f"{node}.id", f"{node}.leftChild", f"{node}.rightChild", f"{node}.prediction",
            f"{split}.featureIndex", F.get(f"{split}.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        ).collect()
        nodes = {(r.treeID, r.id): r for r in rows}
        level = [(key, -1, None, True) for key in sorted(nodes) if key[1] == 0]
        found, levels = [], [0]
        while level:
            below = []
            for place, (key, _, _, _) in enumerate(level, len(found)):
                r = nodes[key]
                if r.leftChild >= 0:
                    below += [((r.treeID, r.leftChild), place, r, True), ((r.treeID, r.rightChild), place, r, False)]
            found += level
            levels.append(len(found))
            level = below
        leaves = np.array([n for n, (key, *_) in enumerate(found) if nodes[key].leftChild < 0])
        return cls(
            np.array([parent for _, parent, _, _ in found]), np.array([r.featureIndex if r else -1 for _, _, r, _ in found]),
            np.array([r.threshold if r else 0.0 for _, _, r, _ in found]), np.array([left for *_, left in found]),
            levels, leaves, np.array([nodes[found[n][0]].prediction for n in leaves]) / levels[1],
        )

    def reached(self, rows: np.ndarray, group: np.ndarray) -> np.ndarray:
        """For each leaf and row, whether the row passes all tests of the ``group`` of features on the way."""
        inside = np.ones((len(self.parent), len(rows)), bool)
        for start, end in zip(self.levels[1:], self.levels[2:]):
            level = slice(start, end)
            passed = (rows.T[self.feature[level]] <= self.threshold[level, None]) == self.is_left[level, None]
            inside[level] = inside[self.parent[level]] & (passed | ~group[self.feature[level], None])
        return inside[self.leaves]


def blocks(batches: Iterator[pa.RecordBatch], forest: Forest, features: Sequence[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their features as a matrix, small enough to meet all nodes at once."""
    size = max(1, TESTS_AT_ONCE // len(forest.parent))
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            yield part, np.stack([part.column(f).to_numpy(zero_copy_only=False) for f in features], axis=1)


def leaf_shares(forest: Forest, train: DataFrame, features: Sequence[str], groups: np.ndarray) -> np.ndarray:
    """For both groups, the share of ``train`` that passes the group's tests of each leaf."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed, n = np.zeros((2, len(forest.leaves)), np.int64), 0
        for _, rows in blocks(batches, forest, features):
            passed += np.stack([forest.reached(rows, group).sum(axis=1) for group in groups])
            n += len(rows)
        if n:
            yield pa.record_batch([np.arange(-1, len(forest.leaves)), *[np.append(n, p) for p in passed]], names=["leaf", "first", "second"])

    doubles = train.select(*[F.col(f).cast("double").alias(f) for f in features])
    # one row for each leaf: bounded by the size of the model
    found = doubles.mapInArrow(count, "leaf long, first long, second long").groupBy("leaf").agg(F.sum("first"), F.sum("second")).collect()
    counts = np.array(sorted(map(tuple, found)), float).reshape(-1, 3)[:, 1:].T
    return counts[:, 1:] / counts[:, :1]


def attribute(forest: Forest, predicted: DataFrame, train: DataFrame, first: Sequence[str], second: Sequence[str]) -> DataFrame:
    """``predicted`` with what the ``first`` and ``second`` features add to the mean prediction, ``base``.

    ``predicted`` and ``train`` hold the forest's ``prediction`` beside all features, in the order of the fit: the
    first group, then the second. What a group adds is the mean of two steps: from the mean prediction to that with the
    group as it is in the row, and from that with the other group as it is to the row's prediction. A group that no tree
    asks adds nothing. Without training rows there is no result.
    """
    features = [*first, *second]
    groups = np.arange(len(features)) < len(first)
    groups = np.stack([groups, ~groups])
    base = train.agg(F.avg("prediction")).first()[0]
    schema = StructType([*predicted.schema.fields]).add("_first", "double").add("_second", "double")
    if base is None:
        return predicted.limit(0).select("*", *[F.lit(0.0).alias(c) for c in ("base", "first", "second")])
    shares = leaf_shares(forest, train, features, groups)

    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in blocks(batches, forest, features):
            own = [(forest.values * shares[1 - k]) @ forest.reached(rows, groups[k]) for k in range(2)]
            yield pa.record_batch([*part.columns, *map(pa.array, own)], names=[*part.schema.names, "_first", "_second"])

    used = [bool(group[forest.feature[forest.levels[1] :]].any()) for group in groups]
    a, b, p = F.col("_first"), F.col("_second"), F.col("prediction")
    parts = [((a - base) + (p - b)) / 2 if used[0] else F.lit(0.0), ((b - base) + (p - a)) / 2 if used[1] else F.lit(0.0)]
    return predicted.mapInArrow(means, schema).select(
        *predicted.columns, F.lit(base).alias("base"), parts[0].alias("first"), parts[1].alias("second")
    )
