"""A corrected table equals a full build, and rows that no change touches are not built again."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.operators.integrate import region_surveys
from pavelab.plans.corrections import apply_corrections, build_release, mark_touched
from pavelab.plans.prepare import complete_feature_rows
from pavelab.sources import load_raw_tables, read_stored, write_stored
from sqlcheck import as_multiset


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_equals_a_full_build_after_changes_and_a_replay(spark, scale, request, tmp_path):
    raw, folder = load_raw_tables(spark, request.getfixturevalue(scale)), str(tmp_path)
    wind, traffic = raw.climate["wind"], raw.traffic_annual
    some = F.col("MERRA_ID") % 3 == 0
    corrected = wind.withColumn("WIND_VELOCITY_AVG", F.when(some, F.col("WIND_VELOCITY_AVG") * 2).otherwise(F.col("WIND_VELOCITY_AVG")))
    # odd years come in with the new release, years that five divides are withdrawn
    old = replace(raw, traffic_annual=traffic.where("YEAR % 2 = 0"))
    new = replace(raw, climate=raw.climate | {"wind": corrected}, traffic_annual=traffic.where("YEAR % 5 != 0"))
    changes = {"wind": wind.where(some), "traffic_annual": traffic.where("YEAR % 2 = 1 OR YEAR % 5 = 0")}
    build_release(spark, folder, old)
    want = as_multiset(map(tuple, complete_feature_rows(new).collect()))
    for _ in range(2):
        found = apply_corrections(spark, folder, new, changes)
        assert found.columns == [*P.FEATURE_TABLE_COLUMNS, "recomputed"]
        assert as_multiset(map(tuple, found.drop("recomputed").collect())) == want
    assert found.where("YEAR % 2 = 1 AND NOT recomputed").count() == 0 < found.where("NOT recomputed").count()


def test_untouched_rows_are_carried_over(spark, sf001, tmp_path):
    raw, folder = load_raw_tables(spark, sf001), str(tmp_path)
    build_release(spark, folder, raw)
    marked = read_stored(spark, folder, "feature_table").withColumn(P.TARGET, F.lit(-1.0))
    write_stored(marked, spark, folder, "feature_table")
    found = apply_corrections(spark, folder, raw, {"solar": raw.climate["solar"].where("MONTH <= 6")}).collect()
    assert {(r.MONTH <= 6, r.recomputed, r[P.TARGET] == -1.0) for r in found} == {(True, True, False), (False, False, True)}


def test_marking_rows_sends_no_record_through_the_driver(spark, sf0001):
    raw = load_raw_tables(spark, sf0001)
    changes = {"humidity": raw.climate["humidity"], "traffic_annual": raw.traffic_annual}
    marked = mark_touched(region_surveys(raw.rutting, P.STUDY_STATES), changes, raw.grid_section)
    assert "BroadcastExchange" not in marked._jdf.queryExecution().executedPlan().toString()
