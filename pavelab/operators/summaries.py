"""Summaries of row batches that merge: moments and quantile sketches.

A batch is read once, when it arrives. A profile of any number of batches needs their summaries only.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pavelab.operators.linear_search import fold_moments, one_row

#: size of the quantile sketches; ranks are off by about 0.3% of the rows, well below 1%
SKETCH_SIZE = 1000
SUMMARY = "n long, means array<double>, covariances array<double>, lows array<double>, highs array<double>, sketches array<binary>"


@dataclass(frozen=True)
class BatchMoments:
    """Number of rows, means and population covariances of some columns."""

    n: int
    means: np.ndarray
    covariances: np.ndarray

    def __add__(self, other: BatchMoments) -> BatchMoments:
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        apart = other.means - self.means
        within = (self.n * self.covariances + other.n * other.covariances) / n
        return BatchMoments(n, self.means + apart * (other.n / n), within + np.outer(apart, apart) * (self.n * other.n / n**2))

    def products(self) -> np.ndarray:
        """Sums of products of the columns as they are, without centering."""
        return self.n * (self.covariances + np.outer(self.means, self.means))

    def deviations(self) -> list[float | None]:
        """Sample standard deviations; None for a single row."""
        if self.n < 2:
            return [None] * len(self.means)
        return np.sqrt(np.diag(self.covariances) * self.n / (self.n - 1)).tolist()

    def correlations(self, with_column: int) -> list[float | None]:
        """Pearson correlation of each column with one of them; None where either is constant."""
        spread = np.sqrt(np.diag(self.covariances))
        return [
            None if not (s > 0 and spread[with_column] > 0) else 1.0 if i == with_column
            else float(np.clip(self.covariances[i, with_column] / (s * spread[with_column]), -1, 1))
            for i, s in enumerate(spread)
        ]


def summarize(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the summary of ``columns``, or none if there are no rows. Values must not be null or NaN."""
    x = [F.col(c).cast("double") for c in columns]
    center = one_row(rows, columns)
    if center is None:
        return rows.sparkSession.createDataFrame([], SUMMARY)
    moments = fold_moments(rows.withColumn("_all", F.lit(0)), columns, "_all", center)[0]
    means, covariances = np.array(center) + moments.sums / moments.n, moments.covariances()

    def constant(values: np.ndarray) -> Column:
        return F.from_json(F.lit(json.dumps(values.ravel().tolist())), "array<double>")

    return rows.agg(
        F.count("*").alias("n"), constant(means).alias("means"), constant(covariances).alias("covariances"),
        F.array(*map(F.min, x)).alias("lows"), F.array(*map(F.max, x)).alias("highs"),
        F.array(*[F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)) for v in x]).alias("sketches"),
    )


def merged_moments(summaries: Iterable, p: int) -> BatchMoments:
    """Moments of all batches together, from rows with ``n``, ``means`` and ``covariances``."""
    total = BatchMoments(0, np.zeros(p), np.zeros((p, p)))
    for s in summaries:
        total = total + BatchMoments(s.n, np.array(s.means), np.array(s.covariances).reshape(p, p))
    return total


def merged_ranges(summaries: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """``key``, ``feature``, ``min``, ``max``, ``q1``, ``median`` and ``q3`` for each value of ``key``, from merged sketches."""
    each = summaries.select(key, F.posexplode(F.arrays_zip("lows", "highs", "sketches")).alias("at", "own"))
    merged = each.groupBy(key, "at").agg(
        F.min("own.lows").alias("min"), F.max("own.highs").alias("max"), F.kll_merge_agg_double("own.sketches", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    return merged.select(key, F.get(F.array(*map(F.lit, columns)), F.col("at")).alias("feature"), "min", "max", *quartiles)
