"""Model operators: closed forms, aggregate baselines and tree properties."""

from __future__ import annotations

import numpy as np
import pytest

from sqlcheck import assert_same_rows, data_dir, duck
from pavelab import presets as P
from pavelab.operators import models as M
from pavelab.plans import models, profile

CASES = [
    (models.mean_baseline_predictions, models.MEAN_BASELINE_PREDICTIONS_SQL),
    (models.baseline_cv_error, models.BASELINE_CV_ERROR_SQL),
    (models.baseline_model_run, models.BASELINE_MODEL_RUN_SQL),
    (models.tree_stump, models.TREE_STUMP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def _xy(spark, folder, features):
    rows = profile.training_rows(spark, folder).select(P.TARGET, *features).collect()
    a = np.array(rows, dtype=float)
    return a[:, 1:], a[:, 0]


def _standardize(x):
    """(x - mean) / sample std; a constant column maps to 0."""
    sd = x.std(axis=0, ddof=1)
    return np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0), 0.0)


def test_least_squares_matches_normal_equations(spark, sf001):
    x, y = _xy(spark, sf001, P.LINEAR_FEATURES)
    z = np.column_stack([np.ones(len(y)), _standardize(x)])
    coef, *_ = np.linalg.lstsq(z, y, rcond=None)
    got = {r.feature: r.coefficient for r in models.least_squares_fit(spark, sf001).collect()}
    mine = np.array([got["intercept"]] + [got[f] for f in P.LINEAR_FEATURES])
    # same optimum: equal squared error, coefficients equal up to conditioning
    def sse(c):
        return float(np.sum((y - z @ c) ** 2))

    assert sse(mine) == pytest.approx(sse(coef), rel=1e-9)
    assert np.linalg.norm(mine - coef) <= 1e-4 * np.linalg.norm(coef)


def test_ridge_matches_closed_form(spark, sf001):
    """With alpha = 0 the objective is (1/2n)|(y - b - Zw)/s|^2 + lam/(2s)|w/S|^2."""
    lam = 0.1
    x, y = _xy(spark, sf001, P.LINEAR_FEATURES)
    z = _standardize(x)
    n = len(y)
    s = y.std()  # population deviation of the target
    w = np.linalg.solve(z.T @ z / n + lam * s / y.var(ddof=1) * np.eye(z.shape[1]), z.T @ (y - y.mean()) / n)
    w[~z.any(axis=0)] = 0.0
    b = y.mean()
    train, _ = models._model_input(spark, sf001)
    fitted = M.fit_single(train, "linear", P.LINEAR_FEATURES, P.TARGET, {"reg_param": lam, "elastic_net_param": 0.0})
    lr = M.regressor_stage(fitted)
    assert lr.intercept == pytest.approx(b, rel=1e-6)
    got = lr.coefficients.toArray()
    assert np.linalg.norm(got - w) <= 1e-4 * np.linalg.norm(w)


def test_cross_validation_uses_the_hash_folds(spark, sf001):
    train, _ = models._model_input(spark, sf001)
    grid = {"reg_param": (0.0, 0.5), "elastic_net_param": (0.0,)}
    r = M.tune(train, "linear", P.LINEAR_FEATURES, P.TARGET, grid, parallelism=2)
    x_all = np.array(train.select("fold", P.TARGET, *P.LINEAR_FEATURES).collect(), dtype=float)
    fold, y, x = x_all[:, 0], x_all[:, 1], x_all[:, 2:]
    errs = []
    for k in range(5):
        tr, va = fold != k, fold == k
        mu, sd = x[tr].mean(axis=0), x[tr].std(axis=0, ddof=1)
        safe = np.where(sd > 0, sd, 1.0)
        z = np.column_stack([np.ones(tr.sum()), np.where(sd > 0, (x[tr] - mu) / safe, 0.0)])
        coef, *_ = np.linalg.lstsq(z, y[tr], rcond=None)
        pred = coef[0] + np.where(sd > 0, (x[va] - mu) / safe, 0.0) @ coef[1:]
        errs.append(np.sqrt(np.mean((y[va] - pred) ** 2)))
    assert r.cv_rmse[0] == pytest.approx(float(np.mean(errs)), rel=1e-6)
    assert r.best_index in (0, 1)


def test_tree_models_on_a_small_grid(spark, sf001):
    train, test = models._model_input(spark, sf001)
    base = models.baseline_model_run(spark, sf001).first()
    for family, grid in [
        ("tree", {"max_depth": (3,), "min_rows_per_leaf": (1, 4), "min_gain": (0.0,), "max_bins": (32,)}),
        ("forest", {"n_trees": (10,), "max_depth": (4,), "min_rows_per_leaf": (1,), "feature_subset": ("onethird",)}),
    ]:
        r = M.tune(train, family, P.FEATURES, P.TARGET, grid, parallelism=4)
        assert min(r.cv_rmse) == r.best_cv_rmse
        imp = M.regressor_stage(r.model).featureImportances.toArray()
        assert imp.min() >= 0 and abs(imp.sum() - 1.0) < 1e-9
        assert r.best_cv_rmse < base.cv_rmse
        scored = r.model.transform(test).collect()
        ys = [row[P.TARGET] for row in train.select(P.TARGET).collect()]
        assert all(min(ys) - 1e-9 <= row.prediction <= max(ys) + 1e-9 for row in scored)


def _errors_of_single_fits(train, family, features, grid):
    est = M.model_pipeline(family, features, P.TARGET).getStages()[-1]
    settings, _ = M.param_grid(family, est, grid)
    folds = sorted(k for k, in train.select("fold").distinct().collect())
    return [
        np.mean([
            M.rmse(M.fit_single(train.where(f"fold != {k}"), family, features, P.TARGET, s).transform(train.where(f"fold = {k}")), P.TARGET)
            for k in folds
        ])
        for s in settings
    ]


@pytest.mark.parametrize("family,grid", [
    ("linear", {"reg_param": (0.0, 0.1, 0.5), "elastic_net_param": (0.0, 0.5, 1.0)}),
    ("tree", {"max_depth": (2, 5), "min_rows_per_leaf": (2,), "min_gain": (0.0, 0.05, 0.5), "max_bins": (32,)}),
    ("boosted", {"max_depth": (2,), "n_rounds": (3, 6), "step_size": (0.1, 0.2)}),
])
def test_shared_fits_have_the_errors_of_single_fits(spark, sf001, family, grid):
    train = models._model_input(spark, sf001)[0].where("fold < 3").cache()
    features = P.LINEAR_FEATURES if family == "linear" else P.FEATURES
    found = M.tune(train, family, features, P.TARGET, grid, parallelism=8).cv_rmse
    assert found == pytest.approx(_errors_of_single_fits(train, family, features, grid), rel=1e-5)


def test_seeded_fit_repeats(spark, sf001):
    train, test = models._model_input(spark, sf001)
    setting = {"n_trees": 5, "max_depth": 3, "min_rows_per_leaf": 1, "feature_subset": "sqrt"}
    a = M.fit_single(train, "forest", P.FEATURES, P.TARGET, setting).transform(test).select("prediction").collect()
    b = M.fit_single(train, "forest", P.FEATURES, P.TARGET, setting).transform(test).select("prediction").collect()
    assert a == b


def test_forests_keep_the_node_of_each_row(spark, sf001):
    train, test = models._model_input(spark, sf001)
    pipe = M.model_pipeline("forest", P.FEATURES, P.TARGET)
    forest = pipe.getStages()[-1].setNumTrees(5).setMaxDepth(8)
    assert forest.getCacheNodeIds()
    kept = pipe.fit(train).transform(test).select("prediction").collect()
    forest.setCacheNodeIds(False)
    assert pipe.fit(train).transform(test).select("prediction").collect() == kept


def test_fit_partitions_grow_with_rows():
    assert M.fit_partitions(10) == 1
    assert M.fit_partitions(200_001) == 2
    assert M.fit_partitions(10**12) == 5_000_000


def _elastic_net_cd(z, y, lam, alpha, iters=20000, tol=1e-13):
    """Coordinate descent on (1/2n)|(y - b - Zw)/s|^2 + (lam/s)*(alpha*|w/S|_1 + (1 - alpha)/2*|w/S|^2),
    with s the population and S the sample deviation of the target."""
    n, p = z.shape
    s, big_s = y.std(), y.std(ddof=1)
    yc = y - y.mean()
    w = np.zeros(p)
    r = yc.copy()
    norms = (z * z).sum(axis=0) / n
    for _ in range(iters):
        biggest = 0.0
        for j in range(p):
            if norms[j] == 0:
                continue
            rho = z[:, j] @ (r + z[:, j] * w[j]) / n
            new = np.sign(rho) * max(abs(rho) - lam * alpha * s / big_s, 0.0) / (norms[j] + lam * (1 - alpha) * s / big_s**2)
            r -= z[:, j] * (new - w[j])
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest < tol:
            break
    return y.mean(), w


@pytest.mark.parametrize("lam,alpha", [(0.1, 0.5), (0.3, 1.0)])
def test_elastic_net_matches_coordinate_descent(spark, sf001, lam, alpha):
    x, y = _xy(spark, sf001, P.LINEAR_FEATURES)
    b, w = _elastic_net_cd(_standardize(x), y, lam, alpha)
    train, _ = models._model_input(spark, sf001)
    setting = {"reg_param": lam, "elastic_net_param": alpha}
    lr = M.regressor_stage(M.fit_single(train, "linear", P.LINEAR_FEATURES, P.TARGET, setting))
    got = lr.coefficients.toArray()
    assert np.linalg.norm(got - w) <= 1e-3 * np.linalg.norm(w)
    assert ((np.abs(got) < 1e-6) == (np.abs(w) < 1e-6)).all()


def test_stored_search_round_trip(spark, sf001, tmp_path):
    train, test = models._model_input(spark, sf001)
    grid = {"max_depth": (2, 3), "min_rows_per_leaf": (1,), "min_gain": (0.0,), "max_bins": (16,)}
    r = M.tune(train, "tree", P.FEATURES, P.TARGET, grid, parallelism=2)
    r.extra["test_rmse"] = M.rmse(r.model.transform(test), P.TARGET)
    path = str(tmp_path / "search")
    assert models._load_search(spark, path) is None
    models._save_search(spark, path, r)
    back = models._load_search(spark, path)
    assert back.cv_rmse == r.cv_rmse and back.best_index == r.best_index and back.settings == r.settings
    a = r.model.transform(test).select("prediction").collect()
    b = back.model.transform(test).select("prediction").collect()
    assert a == b
