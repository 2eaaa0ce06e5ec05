"""Regressors, cross-validated search and error metrics on MLlib.

Each model family is a ``Pipeline`` of vector assembly, optional scaling
and one MLlib regressor. The search cross-validates over a fold column, so
folds come from the portable hash and not from a random draw, and the
scaler is refitted inside every fold.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pavelab.operators.boosted_search import cross_validate_boosted, cross_validate_trees
from pavelab.operators.forest_search import cross_validate_forests
from pavelab.operators.linear_search import cross_validate

# Names used in reports mapped to each regressor's own parameter names.
_PARAM_NAMES = {
    "linear": {"reg_param": "regParam", "elastic_net_param": "elasticNetParam"},
    "tree": {
        "max_depth": "maxDepth",
        "min_rows_per_leaf": "minInstancesPerNode",
        "min_gain": "minInfoGain",
        "max_bins": "maxBins",
    },
    "forest": {
        "n_trees": "numTrees",
        "max_depth": "maxDepth",
        "min_rows_per_leaf": "minInstancesPerNode",
        "feature_subset": "featureSubsetStrategy",
    },
    "boosted": {"max_depth": "maxDepth", "n_rounds": "maxIter", "step_size": "stepSize"},
}


def assemble(features: Sequence[str], output: str = "features") -> VectorAssembler:
    """Pack columns into one vector in list order; null or NaN is an error."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def regressor(family: str, target: str, seed: int = 42):
    if family == "linear":
        # The normal-equation solver aggregates X'X once per fit (one pass over the rows) and handles
        # the L1 part by quasi-Newton steps on that small matrix.
        return LinearRegression(
            featuresCol="features", labelCol=target, solver="normal", standardization=True, fitIntercept=True, tol=1e-12, maxIter=2000,
        )
    if family == "tree":
        return DecisionTreeRegressor(featuresCol="features", labelCol=target, seed=seed)
    if family == "forest":
        # With its node kept for each tree, a row does not walk down from the root again at every level.
        return RandomForestRegressor(featuresCol="features", labelCol=target, seed=seed, maxBins=32, cacheNodeIds=True)
    if family == "boosted":
        return GBTRegressor(
            featuresCol="features", labelCol=target, seed=seed, lossType="squared", maxBins=32,
            featureSubsetStrategy="all",
        )
    raise ValueError(f"unknown model family {family!r}")


def model_pipeline(family: str, features: Sequence[str], target: str, seed: int = 42) -> Pipeline:
    """Assembly, scaling for the linear family, and the regressor."""
    if family == "linear":
        stages = [
            assemble(features, "raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        ]
    else:
        stages = [assemble(features)]
    return Pipeline(stages=stages + [regressor(family, target, seed)])


def param_grid(family: str, est, grid: Mapping[str, Sequence]) -> tuple[list[dict], list]:
    """Cartesian grid in declared order (first parameter outermost)."""
    names = list(grid)
    settings = [dict(zip(names, combo)) for combo in itertools.product(*[grid[n] for n in names])]
    builder = ParamGridBuilder()
    for n in names:
        builder = builder.addGrid(est.getParam(_PARAM_NAMES[family][n]), list(grid[n]))
    maps = builder.build()
    return settings, maps


def rmse(scored: DataFrame, target: str, prediction: str = "prediction") -> float | None:
    """Root mean squared error as one distributed aggregate; None without rows."""
    err = F.col(target) - F.col(prediction)
    return scored.agg(F.sqrt(F.avg(err * err))).first()[0]


def settings_text(setting: Mapping[str, object]) -> str:
    return ",".join(f"{k}={v}" for k, v in setting.items())


@dataclass
class SearchResult:
    family: str
    settings: list[dict]
    cv_rmse: list[float]
    best_index: int
    model: PipelineModel
    extra: dict = field(default_factory=dict)

    @property
    def best_settings(self) -> dict:
        return self.settings[self.best_index]

    @property
    def best_cv_rmse(self) -> float:
        return self.cv_rmse[self.best_index]


def fit_partitions(n_rows: int, rows_per_partition: int = 200_000) -> int:
    """Partition count for model fitting, from the measured row count.

    Tree learners run one job per level and the search runs hundreds of
    fits, so tiny partitions cost more in scheduling than they save; large
    inputs still get one task per ``rows_per_partition`` rows.
    """
    return max(1, -(-n_rows // rows_per_partition))


def stable_order(df: DataFrame, partitions: int) -> DataFrame:
    """Fix the partitioning and row order the seeded learners see.

    Bootstrap samples and split sketches of MLlib trees depend on which rows
    share a partition and in what order; hashing whole rows into a count
    derived from the data (not from the cluster) and sorting within
    partitions makes a seeded fit repeatable on any cluster size. Hashing
    the whole row, not a section key, keeps a section that holds a large
    share of the rows from landing in one partition.
    """
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)


def tune(
    train: DataFrame,
    family: str,
    features: Sequence[str],
    target: str,
    grid: Mapping[str, Sequence],
    fold_col: str = "fold",
    seed: int = 42,
    parallelism: int = 16,
) -> SearchResult:
    """Score every setting by the mean of its fold RMSEs, refit the best.

    Each error is that of a fit on the rows outside fold k, taken on fold k. No setting needs a model for that: linear ones
    follow from the moments of each fold, and trees grow where their rows are. One tree answers all depths and least gains,
    and one boosted ensemble all numbers of rounds. ``parallelism`` is the number of tasks that choose splits.
    The first of tied settings wins. Folds without rows are skipped.
    """
    pipe = model_pipeline(family, features, target, seed)
    est = pipe.getStages()[-1]
    settings, maps = param_grid(family, est, grid)
    rows = train.cache()
    try:
        if family == "linear":
            metrics = cross_validate(rows, features, target, settings, fold_col)
        elif family == "forest":
            metrics = cross_validate_forests(rows, features, target, settings, fold_col, seed)
        elif family == "tree":
            metrics = cross_validate_trees(rows, features, target, settings, fold_col, parallelism)
        else:
            metrics = cross_validate_boosted(rows, features, target, settings, fold_col, parallelism)
        best = int(np.argmin(metrics))
        model = pipe.fit(rows, maps[best])
    finally:
        rows.unpersist()
    return SearchResult(family, settings, metrics, best, model)


def fit_single(train: DataFrame, family: str, features: Sequence[str], target: str, setting: Mapping, seed: int = 42) -> PipelineModel:
    pipe = model_pipeline(family, features, target, seed)
    est = pipe.getStages()[-1]
    for k, v in setting.items():
        est.set(est.getParam(_PARAM_NAMES[family][k]), v)
    return pipe.fit(train)


def regressor_stage(model: PipelineModel):
    return model.stages[-1]


def baseline_fold_errors(train: DataFrame, target: str, fold_col: str = "fold") -> DataFrame:
    """(fold, n_rows, fold_rmse, cv_rmse) of predicting the other folds' mean.

    Uses per-fold count, mean and population variance: the squared error of
    a constant c over fold k is var_k + (mean_k - c)^2, so one aggregation
    replaces the five model fits.
    """
    y = F.col(target)
    per_fold = train.groupBy(fold_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(y).alias("s"), F.avg(y).alias("m"), F.var_pop(y).alias("v")
    )
    everyone = Window.partitionBy()
    # Five rows: the global window is tiny.
    other_mean = (F.sum("s").over(everyone) - F.col("s")) / (F.sum("n_rows").over(everyone) - F.col("n_rows"))
    with_err = per_fold.select(
        F.col(fold_col).cast("int").alias("fold"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.sqrt(F.col("v") + (F.col("m") - other_mean) ** 2).alias("fold_rmse"),
    )
    return with_err.select("*", F.avg("fold_rmse").over(everyone).alias("cv_rmse")).orderBy("fold")
