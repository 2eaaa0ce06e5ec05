"""Jobs on tables of several part files, on replaced inputs and with small search grids."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.plans import models, prepare
from pavelab.plans.prepare import FEATURE_TABLE_SQL
from pavelab.plans.profile import prune_by_vif_stepwise, section_grouped_split
from pavelab.plans.traffic import DAILY_TRAFFIC_ROLLUP_SQL
from pavelab.sources import read_raw
from pavelab.sources.storage import newest_version, read_stored, stored_path, write_stored
from pavelab.streaming.daily_rollup import stream_daily_traffic_rollup
from pavelab.streaming.survey_enrichment import stream_survey_enrichment
from sqlcheck import as_multiset, duck

TINY_GRIDS = {
    "linear": {"regParam": [0.0, 0.1], "elasticNetParam": [0.0]},
    "tree": {"maxDepth": [2, 4]},
    "forest": {"numTrees": [3], "maxDepth": [2, 3]},
    "boosted": {"maxIter": [2], "maxDepth": [2]},
}


def linked_tables(source: str, folder, but: str) -> str:
    """A folder with all tables of ``source`` except one."""
    os.makedirs(folder)
    for name in os.listdir(source):
        if name != f"{but}.parquet":
            os.symlink(os.path.join(source, name), folder / name)
    return str(folder)


@pytest.mark.parametrize(("table", "job", "sql"), [
    ("traffic_daily", stream_daily_traffic_rollup, DAILY_TRAFFIC_ROLLUP_SQL),
    ("rutting", stream_survey_enrichment, FEATURE_TABLE_SQL),
])
def test_streams_read_tables_of_part_files(spark, sf0001, tmp_path, table, job, sql):
    data = linked_tables(sf0001, tmp_path / "data", table)
    read_raw(spark, sf0001, table).repartition(3).write.parquet(f"{data}/{table}.parquet")
    want = duck(sf0001).execute(sql).fetchall()
    assert as_multiset(map(tuple, job(spark, data).collect())) == as_multiset(want)


def test_rebuilt_tables_leave_readers_alone(spark, sf0001, tmp_path):
    first = prepare.build_feature_table(spark, sf0001)
    prepare.build_feature_table(spark, sf0001)
    assert first.count() == prepare.feature_table(spark, sf0001).count()
    data = str(tmp_path)
    path = write_stored(spark.range(3), spark, data, "numbers")
    # a write that stopped halfway has files but no mark of success
    spark.range(9).write.parquet(f"{stored_path(spark, data, 'numbers')}/99999999999999999999-half")
    half = f"{stored_path(spark, data, 'numbers')}/99999999999999999999-half/_SUCCESS".removeprefix("file:")
    os.rename(half, half.replace("_SUCCESS", "_temporary"))
    assert newest_version(spark, data, "numbers").endswith(path.rsplit("/", 1)[-1])
    assert read_stored(spark, data, "numbers").count() == 3


@pytest.fixture
def tiny(monkeypatch):
    grids = {family: {k: grid[k] for k in grid if k in models.GRIDS[family]} for family, grid in TINY_GRIDS.items()}
    # settings that a family's full grid has besides take their first value
    full = {f: {k: grids[f].get(k, v[:1]) for k, v in models.GRIDS[f].items()} for f in grids}
    monkeypatch.setattr(models, "GRIDS", full)


def test_model_reports(spark, sf001, tiny):
    runs = {r.family: r for r in models.model_comparison(spark, sf001).collect()}
    assert set(runs) >= {"linear", "tree", "forest", "boosted"}
    baseline = next(r for family, r in runs.items() if family not in TINY_GRIDS)
    for family, run in ("linear", models.linear_model_run), ("tree", models.tree_model_run), ("forest", models.forest_model_run), ("boosted", models.boosted_model_run):
        row = run(spark, sf001).first()
        assert row.test_rmse == pytest.approx(runs[family].test_rmse)
        assert row.cv_rmse < baseline.cv_rmse * 1.2
    for grid in models.elastic_net_grid_search, models.tree_grid_search, models.forest_grid_search, models.boosted_grid_search:
        rows = grid(spark, sf001).collect()
        assert [r.best for r in rows].count(True) == 1
        assert min(r.cv_rmse for r in rows) == next(r.cv_rmse for r in rows if r.best)
    assert models.linear_coefficients(spark, sf001).count() >= len(P.LINEAR_FEATURES)
    for total, in models.feature_importances(spark, sf001).groupBy("family").agg(F.sum("importance")).select("sum(importance)").collect():
        assert total == pytest.approx(1)
    predicted = models.forest_test_predictions(spark, sf001)
    error = predicted.agg(F.sqrt(F.avg((F.col("prediction") - F.col(P.TARGET)) ** 2))).first()[0]
    assert error == pytest.approx(runs["forest"].test_rmse)


def test_errors_follow_the_held_out_rows(spark, sf001, tiny, monkeypatch):
    before = models.tree_model_run(spark, sf001).first()
    rows = models.held_out_rows
    monkeypatch.setattr(models, "held_out_rows", lambda *a: rows(*a).withColumn(P.TARGET, F.col(P.TARGET) + 100))
    after = models.tree_model_run(spark, sf001).first()
    assert after.cv_rmse == before.cv_rmse
    assert after.test_rmse > before.test_rmse + 50


def test_further_model_jobs(spark, sf001, tiny):
    """One split by section, pruned features, and both traffic sources."""
    by_section = models.section_split_model_comparison(spark, sf001).collect()
    assert sorted(r.rank_cv for r in by_section) == [1, 2, 3, 4, 5]
    assert len({(r.n_train, r.n_test) for r in by_section}) == 1
    split = section_grouped_split(spark, sf001).groupBy("split").agg(F.sum("n_rows").alias("n")).collect()
    assert {r.split: r.n for r in split}["train"] == by_section[0].n_train

    pruned = models.vif_pruned_linear_model_run(spark, sf001).first()
    kept = prune_by_vif_stepwise(spark, sf001).where("step IS NULL").select("feature").collect()
    assert set(pruned.features.split(",")) == {name for name, in kept}
    assert pruned.n_features == len(kept) and pruned.cv_rmse > 0

    rows = {(r.traffic_source, r.family): r for r in models.monthly_feature_model_run(spark, sf001).collect()}
    assert len(rows) == 10 and len({(r.n_train, r.n_test) for r in rows.values()}) == 1
    assert rows["annual", "baseline"].cv_rmse == pytest.approx(rows["daily", "baseline"].cv_rmse)


def test_feature_table_from_csv_exports(spark, odd, tmp_path):
    for name in ["rutting", "grid_section", "traffic_annual", *P.CLIMATE_TABLES]:
        table = read_raw(spark, odd, name)
        table = table.select(*reversed(table.columns), F.lit("x").alias("NOT_NEEDED"))
        spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        table.write.options(header=True, nullValue="NULL", **spaces).csv(f"{tmp_path}/{name}.csv")
    found = prepare.build_feature_table_from_csv(spark, str(tmp_path))
    want = prepare.feature_rows(spark, odd)
    assert found.count() > 0 and found.dtypes == want.dtypes
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0
