"""Forest settings are compared without building a model for each."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from pavelab.operators import models as M
from pavelab.operators.forest_search import cross_validate_forests, cut_points

FEATURES = ["a", "b", "c"]
GRID = {"n_trees": (5, 30), "max_depth": (2, 6), "min_rows_per_leaf": (1, 4), "feature_subset": ("onethird", "sqrt")}


@pytest.fixture(scope="module")
def rows(spark):
    drawn = spark.range(3000).select("id", *[(F.abs(F.xxhash64("id", F.lit(k))) % 1000 / 100).alias(c) for k, c in enumerate("abcd")])
    target = F.col("a") * 2 + F.col("b") + F.col("d") / 10
    return drawn.select(*FEATURES, target.alias("y"), (F.col("id") % 5).cast("int").alias("fold")).cache()


def test_only_the_winner_is_fitted_as_a_model(rows, monkeypatch):
    fits, fit = [], RandomForestRegressor._fit
    monkeypatch.setattr(RandomForestRegressor, "_fit", lambda self, data: fits.append(1) or fit(self, data))
    found = M.tune(rows, "forest", FEATURES, "y", GRID)
    assert len(fits) == 1 and len(found.cv_rmse) == 16
    assert found.best_settings["max_depth"] == 6


def test_errors_are_those_of_fitted_forests_also_when_nodes_are_split_by_all_tasks(rows):
    settings, _ = M.param_grid("forest", M.regressor("forest", "y"), {"n_trees": (60,), "max_depth": (3, 6), "min_rows_per_leaf": (4,), "feature_subset": ("all", "sqrt")})
    fitted = [
        np.mean([
            M.rmse(M.fit_single(rows.where(f"fold != {k}"), "forest", FEATURES, "y", s).transform(rows.where(f"fold = {k}")), "y") for k in range(5)
        ])
        for s in settings
    ]
    for group_rows in (100_000, 300):
        found = cross_validate_forests(rows, FEATURES, "y", settings, "fold", 42, group_rows)
        # both draw their samples and features at random
        assert found == pytest.approx(fitted, rel=0.06)
        assert found == cross_validate_forests(rows, FEATURES, "y", settings, "fold", 42, group_rows)


def test_a_feature_with_few_values_can_be_cut_between_all_of_them(spark):
    # one row in a thousand has the value 7
    rows = spark.range(2000).select(F.when(F.col("id") % 1000 == 0, 7).otherwise(F.col("id") % 2).alias("a"), F.col("id").alias("b"), F.lit(1).alias("c"), (F.col("id") % 3).alias("fold"))
    for a, b, c in cut_points(rows, FEATURES, "fold", [0, 1, 2]):
        assert a.tolist() == [0.5, 4.0] and len(b) == 31 and len(c) == 0
