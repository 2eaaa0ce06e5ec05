"""Answer several settings of a tree search from one fit.

A regression tree grows from its root, and each split is chosen without regard to what
follows. So a tree with a smaller depth or a larger least gain is the top of the full tree,
and an ensemble of fewer rounds is the start of a longer one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pavelab.sources.storage import scratch_path

#: settings that differ only in these come from one fit, with the most of each and the least gain
NESTED = {"tree": ("max_depth", "min_gain"), "boosted": ("n_rounds", None), "forest": ("n_trees", "max_depth")}


def shared_fits(family: str, settings: Sequence[Mapping]) -> list[list[int]]:
    """Groups of settings, by number, that one fit answers. The fit to make comes first."""
    most, least = NESTED[family]
    groups: dict[tuple, list[int]] = {}
    for j, setting in enumerate(settings):
        fixed = tuple(v for name, v in setting.items() if name not in (most, least))
        groups.setdefault(fixed, []).append(j)
    return [sorted(g, key=lambda j: (-settings[j].get(most, 0), settings[j].get(least, 0))) for g in groups.values()]


@dataclass(frozen=True)
class FlatTree:
    """A tree as arrays; a leaf has no feature (-1). Inner nodes keep the prediction they would make as leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    gain: np.ndarray
    prediction: np.ndarray

    @classmethod
    def of(cls, model: DecisionTreeRegressionModel, spark: SparkSession) -> FlatTree:
        """Save the tree and read all nodes at once; asking the model for each node takes minutes for deep trees."""
        path = scratch_path(spark)
        model.save(path)
        split = "split.leftCategoriesOrThreshold"
        nodes = spark.read.parquet(f"{path}/data").select(
            "id", "split.featureIndex", F.coalesce(F.get(split, F.lit(0)), F.lit(0.0)).alias("threshold"), "leftChild", "rightChild", "gain", "prediction"
        ).toArrow().sort_by("id")
        # nodes are numbered from 0 on without gaps
        feature, threshold, left, right, gain, prediction = (c.to_numpy() for c in nodes.columns[1:])
        return cls(np.where(left < 0, -1, feature), threshold, left, right, gain, prediction)

    def predict(self, x: np.ndarray, max_depth: int, min_gain: float) -> np.ndarray:
        """Predictions for the rows of ``x`` as if the tree had been grown with these limits."""
        at = np.zeros(len(x), np.int64)
        for _ in range(max_depth):
            moving = np.flatnonzero((self.feature[at] >= 0) & (self.gain[at] >= min_gain))
            if not len(moving):
                break
            node = at[moving]
            goes_left = x[moving, self.feature[node]] <= self.threshold[node]
            at[moving] = np.where(goes_left, self.left[node], self.right[node])
        return self.prediction[at]
