"""Forecasts of later surveys: the split by time, the line against plain least squares, and ranges."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.plans import models
from pavelab.plans.exposure import read_interval_exposure
from pavelab.plans.forecast import FEATURES, KEYS, forecast_later_surveys, forecast_rows, split_by_time
from pavelab.sources.storage import read_stored


def test_dates_up_to_the_share_train(spark):
    days = [1, 2, 2, 3, 4, 4, 4, 5, 6, 7]
    rows = spark.createDataFrame([(d,) for d in days], "d int").select(F.make_date(F.lit(2000), F.lit(1), "d").alias("to_date"))
    for share, last in [(0.7, 4), (0.71, 5), (0.1, 1), (1.0, 7)]:
        train, test = split_by_time(rows, share)
        assert sorted(r.to_date.day for r in train.collect()) == [d for d in days if d <= last]
        assert train.count() + test.count() == len(days)
    assert [df.count() for df in split_by_time(rows.limit(0))] == [0, 0]


def test_forecasts(spark, sf001, monkeypatch):
    monkeypatch.setitem(models.GRIDS, "forest", {"n_trees": (5,), "max_depth": (3, 4), "min_rows_per_leaf": (1,), "feature_subset": ("sqrt",)})
    found = {tuple(r[c] for c in KEYS): r for r in forecast_later_surveys(spark, sf001).collect()}
    rows = forecast_rows(read_interval_exposure(spark, sf001)).toPandas()
    ends = sorted(rows.to_date)
    late = rows.to_date > ends[-(-len(ends) * 4 // 5) - 1]
    assert set(found) == set(rows[late][list(KEYS)].itertuples(index=False, name=None)) and len(found) > 10

    def matrix(part):
        return np.column_stack([part[list(FEATURES)].to_numpy(float), np.ones(len(part))])

    train = rows[~late]
    weights = np.linalg.lstsq(matrix(train), train.to_depth, rcond=None)[0]
    for key, want in zip(rows[late][list(KEYS)].itertuples(index=False, name=None), matrix(rows[late]) @ weights):
        assert found[key].linear_forecast == pytest.approx(want, rel=1e-6)
        assert train.to_depth.min() - 1e-9 <= found[key].forest_forecast <= train.to_depth.max() + 1e-9
    errors = {r.method: r.test_rmse for r in read_stored(spark, sf001, "forecast_errors").collect()}
    assert errors["no_change"] == pytest.approx(np.sqrt(np.mean([(r.from_depth - r.to_depth) ** 2 for r in found.values()])))
    assert set(errors) == {"linear", "forest", "no_change"}
    assert P.TARGET not in next(iter(found.values())).asDict()
