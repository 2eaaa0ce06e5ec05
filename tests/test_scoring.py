"""Predictions for unsurveyed months and effect curves, with a small forest."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.operators import models as M
from pavelab.plans import models
from pavelab.plans.prepare import feature_table
from pavelab.plans.profile import held_out_rows, training_rows
from pavelab.plans.scoring import attribution, effect_curves, known_section_months, predict_months
from pavelab.sources import load_raw_tables

SETTING = {"n_trees": 5, "max_depth": 4, "min_rows_per_leaf": 1, "feature_subset": "onethird"}


@pytest.fixture(scope="module")
def forest(spark, sf001):
    return M.fit_single(training_rows(spark, sf001), "forest", P.FEATURES, P.TARGET, SETTING)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_every_known_month_is_predicted(spark, forest, scale, request):
    folder = request.getfixturevalue(scale)
    surveyed = feature_table(spark, folder)
    found = predict_months(forest, known_section_months(load_raw_tables(spark, folder)), surveyed).cache()
    keys = list(P.ROW_KEYS)
    assert found.count() == found.select(*keys).distinct().count() > surveyed.count()
    assert found.where("surveyed").count() == surveyed.select(*keys).distinct().count()
    single = found.where("n_variants = 1").join(forest.transform(held_out_rows(spark, folder)).select(*keys, F.col("prediction").alias("p")), keys)
    assert single.count() > 0
    assert single.where("prediction != p").count() == 0
    low, high = training_rows(spark, folder if scale == "sf001" else request.getfixturevalue("sf001")).agg(F.min(P.TARGET), F.max(P.TARGET)).first()
    assert found.where(~F.col("prediction").between(low - 1e-9, high + 1e-9)).count() == 0


def test_effect_curves_equal_a_plain_loop(spark, sf001, forest):
    rows = training_rows(spark, sf001).select(*P.FEATURES).cache()
    found = {(r.feature, r.value): r.mean_prediction for r in effect_curves(forest, rows).collect()}
    values = {f: sorted(float(v) for v, in rows.select(f).collect()) for f in P.FEATURES}
    grid = {(f, own[math.ceil(len(own) * k / 10) - 1]) for f, own in values.items() for k in range(1, 10)}
    assert set(found) == grid
    importance = dict(zip(P.FEATURES, M.regressor_stage(forest).featureImportances.toArray()))
    unchanged = forest.transform(rows).agg(F.avg("prediction")).first()[0]
    for f in P.FEATURES[::4]:
        for value in sorted(v for g, v in grid if g == f)[::4]:
            want = forest.transform(rows.withColumn(f, F.lit(value))).agg(F.avg("prediction")).first()[0]
            assert found[f, value] == pytest.approx(want, rel=1e-12)
    for (f, _), mean in found.items():
        if importance[f] == 0:
            assert mean == pytest.approx(unchanged, rel=1e-12)
    assert effect_curves(forest, rows.limit(0)).count() == 0


def test_a_saved_model_is_loaded_and_not_fitted_again(spark, sf001, monkeypatch):
    monkeypatch.setitem(models.GRIDS, "forest", {n: (v,) for n, v in SETTING.items()})
    first = models.saved_model(spark, sf001, "forest")
    monkeypatch.setattr(M, "tune", None)
    again = models.saved_model(spark, sf001, "forest")
    test = held_out_rows(spark, sf001)
    assert again.transform(test).select("prediction").collect() == first.transform(test).select("prediction").collect()


def test_attribution_equals_the_mean_over_all_pairs(spark, sf001, forest, tmp_path):
    path = str(tmp_path / "forest")
    forest.save(path)
    rows, train = feature_table(spark, sf001), training_rows(spark, sf001)
    found = {tuple(r[:5]): r for r in attribution(spark, path, rows, train).collect()}
    assert len(found) == rows.select(*P.ROW_KEYS).distinct().count()

    few = rows.dropDuplicates(list(P.ROW_KEYS)).orderBy(*P.ROW_KEYS).limit(12)
    # every pair of a few rows with all training rows, once for each group of features
    others = train.select(*[F.col(f).alias(f"other_{f}") for f in P.FEATURES])
    means = []
    for own in (P.CLIMATE_FEATURES, P.TRAFFIC_FEATURES):
        pairs = few.crossJoin(others).select(*P.ROW_KEYS, *[F.col(f if f in own else f"other_{f}").alias(f) for f in P.FEATURES])
        means.append({tuple(r[:5]): r.m for r in forest.transform(pairs).groupBy(*P.ROW_KEYS).agg(F.avg("prediction").alias("m")).collect()})
    base = forest.transform(train).agg(F.avg("prediction")).first()[0]
    for r in forest.transform(few).collect():
        key = tuple(r[c] for c in P.ROW_KEYS)
        a, b = (m[key] for m in means)
        want = (r.prediction, base, ((a - base) + (r.prediction - b)) / 2, ((b - base) + (r.prediction - a)) / 2)
        assert tuple(found[key][5:]) == pytest.approx(want, abs=1e-9)
    assert attribution(spark, path, rows, train.limit(0)).count() == 0


def test_a_group_that_no_tree_asks_adds_nothing(spark, sf001, tmp_path):
    train = training_rows(spark, sf001)
    same_trucks = train.select(*[F.lit(1.0).alias(c) if c in P.TRAFFIC_FEATURES else F.col(c) for c in [*P.ROW_KEYS, P.TARGET, *P.FEATURES]])
    path = str(tmp_path / "forest")
    M.fit_single(same_trucks, "forest", P.FEATURES, P.TARGET, SETTING).save(path)
    found = attribution(spark, path, train, train)
    assert found.where("traffic != 0 or abs(base + weather - prediction) > 1e-9").count() == 0
    assert found.where("weather != 0").count() > 0
