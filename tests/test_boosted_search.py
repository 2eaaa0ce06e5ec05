"""Single and boosted trees are compared without building a model for each setting."""

from __future__ import annotations

import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import functions as F

from pavelab.operators import models as M
from pavelab.operators.boosted_search import cross_validate_trees

FEATURES = ["a", "b", "c"]
TREES = {"max_depth": (2, 12), "min_rows_per_leaf": (1, 4), "min_gain": (0.0, 0.5), "max_bins": (16, 32)}


@pytest.fixture(scope="module")
def rows(spark):
    drawn = spark.range(2000).select("id", *[(F.abs(F.xxhash64("id", F.lit(k))) % 1000 / 100).alias(c) for k, c in enumerate("abcd")])
    target = F.col("a") * 2 + F.col("b") + F.col("d") / 10
    return M.stable_order(drawn.select(*FEATURES, target.alias("y"), (F.col("id") % 3).cast("int").alias("fold")), 1).cache()


@pytest.mark.parametrize("family,learner,grid", [
    ("tree", DecisionTreeRegressor, TREES), ("boosted", GBTRegressor, {"max_depth": (2, 3), "n_rounds": (2, 4), "step_size": (0.1, 0.2)}),
])
def test_only_the_winner_is_fitted_as_a_model(rows, monkeypatch, family, learner, grid):
    fits, fit = [], learner._fit
    monkeypatch.setattr(learner, "_fit", lambda self, data: fits.append(1) or fit(self, data))
    M.tune(rows, family, FEATURES, "y", grid)
    assert len(fits) == 1


def test_errors_do_not_depend_on_who_splits_the_nodes(rows):
    settings, _ = M.param_grid("tree", M.regressor("tree", "y"), TREES)
    together = cross_validate_trees(rows, FEATURES, "y", settings, "fold")
    assert cross_validate_trees(rows, FEATURES, "y", settings, "fold", group_rows=200) == pytest.approx(together, rel=1e-9)
    deepest = settings.index({"max_depth": 12, "min_rows_per_leaf": 1, "min_gain": 0.0, "max_bins": 32})
    fitted = [
        M.rmse(M.fit_single(rows.where(f"fold != {k}"), "tree", FEATURES, "y", settings[deepest]).transform(rows.where(f"fold = {k}")), "y")
        for k in range(3)
    ]
    assert together[deepest] == pytest.approx(sum(fitted) / 3, rel=1e-9)
