"""Streaming rollup and enrichment: many micro-batches, late rows, restarts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlcheck import as_multiset, duck
from pavelab import presets as P
from pavelab.operators.models import fit_single
from pavelab.plans.prepare import FEATURE_TABLE_SQL, feature_table
from pavelab.plans.profile import held_out_rows, training_rows
from pavelab.plans.traffic import DAILY_TRAFFIC_ROLLUP_SQL
from pavelab.sources import read_raw
from pavelab.streaming.daily_rollup import run_daily_rollup
from pavelab.streaming.survey_enrichment import run_survey_enrichment
from pavelab.streaming.unusual_surveys import SCHEMA, excess_limits, run_unusual_surveys, with_excess


def _split_into_files(df, folder, n, order_col):
    """Write ``df`` as ``n`` files; the last file holds the oldest rows, so
    they arrive late."""
    ranked = df.withColumn("_part", (F.abs(F.hash(*df.columns)) % (n - 1)).cast("int"))
    oldest = F.col(order_col) <= F.lit(1996)
    ranked = ranked.withColumn("_part", F.when(oldest, F.lit(n - 1)).otherwise(F.col("_part")))
    for i in range(n):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i}")
        )
    return [os.path.join(folder, f"part{i}") for i in range(n)]


def test_daily_rollup_over_many_batches_and_a_restart(spark, sf001, tmp_path):
    inbox = tmp_path / "inbox"
    daily = read_raw(spark, sf001, "traffic_daily")
    parts = _split_into_files(daily, str(tmp_path / "staging"), 4, "YEAR")
    os.makedirs(inbox)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    # first two files, then a stop; the rest arrive later (oldest rows last)
    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), inbox / f"{os.path.basename(p)}-{f}")
    run_daily_rollup(spark, str(inbox), out, ck, bytes_per_batch=1, snapshot_every=2)
    for p in parts[2:]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), inbox / f"{os.path.basename(p)}-{f}")
    got = run_daily_rollup(spark, str(inbox), out, ck, bytes_per_batch=1, snapshot_every=2).collect()
    want = duck(sf001).execute(DAILY_TRAFFIC_ROLLUP_SQL).fetchall()
    assert as_multiset(map(tuple, got)) == as_multiset(want)
    # a rerun with nothing new changes nothing
    again = run_daily_rollup(spark, str(inbox), out, ck, bytes_per_batch=1, snapshot_every=2).collect()
    assert as_multiset(map(tuple, again)) == as_multiset(want)
    # four batches with a snapshot every second one: reads start at a snapshot
    assert os.path.isdir(os.path.join(out, "snapshots", "upto=3"))


def test_survey_enrichment_stream_equals_batch(spark, sf001, tmp_path):
    rutting = read_raw(spark, sf001, "rutting")
    inbox = tmp_path / "surveys"
    rutting.repartition(3).write.parquet(str(inbox))
    out, ck = str(tmp_path / "ft"), str(tmp_path / "ck")
    got = run_survey_enrichment(spark, str(inbox), sf001, out, ck).collect()
    want = duck(sf001).execute(FEATURE_TABLE_SQL).fetchall()
    assert as_multiset(map(tuple, got)) == as_multiset(want)
    again = run_survey_enrichment(spark, str(inbox), sf001, out, ck).collect()
    assert len(again) == len(got)


def test_streams_take_a_single_file(spark, sf001, tmp_path):
    one = {}
    for table in ("traffic_daily", "rutting"):
        read_raw(spark, sf001, table).coalesce(1).write.parquet(str(tmp_path / "staging" / table))
        part, = (tmp_path / "staging" / table).glob("*.parquet")
        one[table] = tmp_path / f"{table}.parquet"
        os.link(part, one[table])
    counts = run_daily_rollup(spark, str(one["traffic_daily"]), str(tmp_path / "counts"), str(tmp_path / "ck1")).collect()
    rows = run_survey_enrichment(spark, str(one["rutting"]), sf001, str(tmp_path / "rows"), str(tmp_path / "ck2")).collect()
    db = duck(sf001)
    for got, sql in ((counts, DAILY_TRAFFIC_ROLLUP_SQL), (rows, FEATURE_TABLE_SQL)):
        assert as_multiset(map(tuple, got)) == as_multiset(db.execute(sql).fetchall())


def test_unusual_surveys_over_batches_and_a_restart(spark, sf001, tmp_path):
    setting = {"n_trees": 3, "max_depth": 3, "min_rows_per_leaf": 1, "feature_subset": "sqrt"}
    model = fit_single(training_rows(spark, sf001), "forest", P.FEATURES, P.TARGET, setting)
    test = held_out_rows(spark, sf001)
    limits = excess_limits(model, test)
    excess = [r.excess for r in with_excess(model, test).collect()]
    q1, q3 = np.quantile(excess, [0.25, 0.75])
    low, high = limits.first()
    assert (low, high) == pytest.approx((q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)))

    inbox, staging = tmp_path / "surveys", tmp_path / "staging"
    read_raw(spark, sf001, "rutting").repartition(4).write.parquet(str(staging))
    os.makedirs(inbox)
    files = sorted(staging.glob("*.parquet"))
    out = str(tmp_path / "out")
    for part in (files[:2], files[2:], []):
        for file in part:
            os.link(file, inbox / file.name)
        found = run_unusual_surveys(spark, str(inbox), sf001, model, limits, out, str(tmp_path / "ck"), bytes_per_batch=1).collect()
    want = with_excess(model, feature_table(spark, sf001)).collect()
    assert as_multiset(r[:-1] for r in found) == as_multiset(map(tuple, want))
    assert all(r.unusual == (not low <= r.excess <= high) for r in found)
    unusual = spark.read.schema(SCHEMA).parquet(f"{out}/unusual/batch=*").collect()
    assert as_multiset(map(tuple, unusual)) == as_multiset(tuple(r) for r in found if r.unusual)

    none = excess_limits(model, test.limit(0))
    found = run_unusual_surveys(spark, str(inbox), sf001, model, none, str(tmp_path / "out2"), str(tmp_path / "ck2"))
    assert found.count() == len(want) and found.where("unusual").count() == 0
