"""Profiling operators: defining SQL at sf0.01 and small hand-made cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sqlcheck import assert_same_rows, data_dir, duck
from pavelab import presets as P
from pavelab.plans import profile

CASES = [
    (profile.train_test_split, profile.TRAIN_TEST_SPLIT_SQL),
    (profile.section_grouped_split, profile.SECTION_GROUPED_SPLIT_SQL),
    (profile.fold_assignment, profile.FOLD_ASSIGNMENT_SQL),
    (profile.target_mean, profile.TARGET_MEAN_SQL),
    (profile.feature_quartiles_exact, profile.FEATURE_QUARTILES_EXACT_SQL),
    (profile.value_ranges, profile.VALUE_RANGES_SQL),
    (profile.box_stats, profile.BOX_STATS_SQL),
    (profile.outlier_values, profile.OUTLIER_VALUES_SQL),
    (profile.feature_target_density, profile.FEATURE_TARGET_DENSITY_SQL),
    (profile.unpivot_features, profile.UNPIVOT_FEATURES_SQL),
    (profile.correlation_matrix, profile.CORRELATION_MATRIX_SQL),
    (profile.target_correlation_ranking, profile.TARGET_CORRELATION_RANKING_SQL),
    (profile.standardize_features, profile.STANDARDIZE_FEATURES_SQL),
    (profile.assemble_feature_vectors, profile.ASSEMBLE_FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def _col(spark, values, name="x"):
    return spark.createDataFrame([(float(v),) for v in values], [name])


def _train_matrix(spark, folder):
    rows = profile.training_rows(spark, folder).select(*P.FEATURES).collect()
    return np.array(rows, dtype=float)


def test_vif_matches_direct_least_squares(spark, sf001):
    x = _train_matrix(spark, sf001)
    got_u = {r.feature: r.vif for r in profile.vif_uncentered(spark, sf001).collect()}
    got_c = {r.feature: r.vif for r in profile.vif_centered(spark, sf001).collect()}
    for i, name in enumerate(P.FEATURES):
        y, others = x[:, i], np.delete(x, i, axis=1)
        if not y.any():
            # an all-zero column: infinite uncentered, undefined centered
            assert got_u[name] == float("inf") and got_c[name] is None
            continue
        coef, *_ = np.linalg.lstsq(others, y, rcond=None)
        r2u = 1 - np.sum((y - others @ coef) ** 2) / np.sum(y ** 2)
        assert got_u[name] == pytest.approx(1 / (1 - r2u), rel=1e-6)
        oc = np.column_stack([np.ones(len(y)), others])
        coef, *_ = np.linalg.lstsq(oc, y, rcond=None)
        r2c = 1 - np.sum((y - oc @ coef) ** 2) / np.sum((y - y.mean()) ** 2)
        assert got_c[name] == pytest.approx(1 / (1 - r2c), rel=1e-6)


def test_vif_ranks_and_pruning_agree(spark, sf001):
    ranked = profile.vif_uncentered(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 21))
    assert all(a.vif >= b.vif for a, b in zip(ranked, ranked[1:]))
    kept = {r.feature: r.kept for r in profile.prune_by_vif(spark, sf001).collect()}
    assert kept == {r.feature: r.vif <= 5 for r in ranked}
    steps = profile.prune_by_vif_stepwise(spark, sf001).collect()
    remaining = [r for r in steps if r.step is None]
    assert remaining and all(r.vif <= 5 for r in remaining) or len(remaining) == 1
    removed = sorted(r.step for r in steps if r.step is not None)
    assert removed == list(range(1, len(removed) + 1))


def test_summary_table_is_rounded_and_ordered(spark, sf001):
    rows = profile.summary_table(spark, sf001).collect()
    assert [r.feature for r in rows] == list(P.PROFILED)
    ranges = {r.feature: r for r in profile.value_ranges(spark, sf001).collect()}
    for r in rows:
        assert r["min"] == round(ranges[r.feature].min_value, 3) or abs(r["min"] - ranges[r.feature].min_value) < 6e-4
        assert r.iqr >= 0


def test_assembly_refuses_missing_values(spark):
    from pyspark.errors import PySparkException

    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 1.0)], ["a", "b"])
    with pytest.raises(PySparkException):
        df.select(profile.feature_array(df, ["a", "b"])).collect()
