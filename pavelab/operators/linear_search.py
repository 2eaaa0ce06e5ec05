"""Cross-validate penalized linear models from sums alone.

One pass over the rows adds up counts, sums and products for each fold. Sums of folds add, so the
fits of every setting on every choice of folds, and their errors on the rest, follow
from these small matrices without reading the rows again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Row count, sums and sums of products of some columns, all less a fixed center."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n + other.n, self.sums + other.sums, self.products + other.products)

    def covariances(self) -> np.ndarray:
        means = self.sums / self.n
        spread = self.products / self.n - np.outer(means, means)
        # a column that does not vary here can keep a trace of rounding
        constant = np.diag(spread) <= 1e-12 * np.diag(self.products) / self.n
        spread[constant] = 0.0
        spread[:, constant] = 0.0
        return spread


def one_row(rows: DataFrame, columns: Sequence[str]) -> tuple[float, ...] | None:
    """Some row's values, to center sums on so that large offsets cost no digits."""
    return rows.select(*[F.col(c).cast("double") for c in columns]).first()


def fold_moments(rows: DataFrame, columns: Sequence[str], fold_col: str, center: Sequence[float] | None = None) -> dict[int, Moments]:
    """Moments of ``columns`` for each fold, less ``center``, or less the values of one row."""
    first = center or one_row(rows, columns)
    if first is None:
        return {}
    p = len(columns)
    x = rows.select(fold_col, *[(F.col(c).cast("double") - F.lit(v)).alias(f"d{i}") for i, (c, v) in enumerate(zip(columns, first))])
    upper = [(i, j) for i in range(p) for j in range(i, p)]
    sums = x.groupBy(fold_col).agg(
        F.count("*"), *[F.sum(f"d{i}") for i in range(p)], *[F.sum(F.col(f"d{i}") * F.col(f"d{j}")) for i, j in upper]
    )
    found = {}
    for fold, n, *values in sums.collect():
        products = np.zeros((p, p))
        for (i, j), v in zip(upper, values[p:], strict=True):
            products[i, j] = products[j, i] = v
        found[fold] = Moments(n, np.array(values[:p]), products)
    return found


def fit_penalized(train: Moments, reg_param: float, elastic_net_param: float) -> tuple[float, np.ndarray]:
    """Intercept and weights (target last among the columns, all centered alike) of one setting, by coordinate descent.

    Minimizes ``sum((y - b - w.z)^2) / (2 n s^2) + (reg_param / s) * (a * sum|w / S| + (1 - a) / 2 * sum (w / S)^2)`` for
    features ``z`` scaled to a sample deviation of 1, where ``a`` is ``elastic_net_param``, ``s`` the population and ``S``
    the sample deviation of the target. A constant feature has weight 0.
    """
    spread = train.covariances()
    p = len(spread) - 1
    weights = np.zeros(p)
    live = np.flatnonzero(np.diag(spread)[:p] > 0)
    if len(live) and spread[p, p] > 0 and train.n > 1:
        sample = train.n / (train.n - 1)
        scale = np.sqrt(np.diag(spread)[live] * sample)
        gram = spread[np.ix_(live, live)] / np.outer(scale, scale)
        target = spread[live, p] / scale
        s, big_s = np.sqrt(spread[p, p]), np.sqrt(spread[p, p] * sample)
        # both penalties times s^2, as the squared errors are not divided by it here
        absolute = reg_param * elastic_net_param * s / big_s
        square = reg_param * (1 - elastic_net_param) * s / big_s**2
        if absolute == 0:
            w = np.linalg.lstsq(gram + square * np.eye(len(live)), target, rcond=None)[0]
        else:
            w = descend(gram, target, absolute, square)
        weights[live] = w / scale
    means = train.sums / train.n
    return float(means[p] - weights @ means[:p]), weights


def descend(gram: np.ndarray, target: np.ndarray, absolute: float, square: float, most: int = 100_000) -> np.ndarray:
    w = np.zeros(len(target))
    for _ in range(most):
        before = w.copy()
        for j in range(len(w)):
            pull = target[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = np.sign(pull) * max(abs(pull) - absolute, 0.0) / (gram[j, j] + square)
        if np.abs(w - before).max() <= 1e-12 * max(1.0, np.abs(w).max()):
            break
    return w


def squared_error(test: Moments, intercept: float, weights: np.ndarray) -> float:
    """Mean squared error over the rows behind ``test``."""
    v = np.append(-weights, 1.0)
    return max(0.0, float(v @ test.products @ v - 2 * intercept * (v @ test.sums)) / test.n + intercept**2)


def cross_validate(
    rows: DataFrame, features: Sequence[str], target: str, settings: Sequence[Mapping[str, float]], fold_col: str
) -> list[float]:
    """For each setting, the mean of its root mean squared errors over the folds, each fitted on the other folds."""
    folds = fold_moments(rows, [*features, target], fold_col)
    errors = []
    for fold, test in folds.items():
        others = [m for k, m in folds.items() if k != fold]
        train = sum(others[1:], others[0])
        errors.append([np.sqrt(squared_error(test, *fit_penalized(train, **setting))) for setting in settings])
    return [float(e) for e in np.mean(errors, axis=0)]
