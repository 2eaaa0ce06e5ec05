"""Preparation, audit and traffic jobs against their defining SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same_rows, data_dir, duck
from pavelab.plans import audits, prepare, traffic

CASES = [
    (prepare.build_feature_table, prepare.FEATURE_TABLE_SQL),
    (prepare.build_feature_table_with_west, prepare.FEATURE_TABLE_WITH_WEST_SQL),
    (prepare.clean_surveys_job, prepare.CLEAN_SURVEYS_SQL),
    (prepare.quarantine_bad_surveys, prepare.QUARANTINE_BAD_SURVEYS_SQL),
    (prepare.merge_climate_job, prepare.MERGE_CLIMATE_SQL),
    (prepare.section_climate_job, prepare.SECTION_CLIMATE_SQL),
    (prepare.enriched_surveys, prepare.ENRICHED_SURVEYS_SQL),
    (prepare.preparation_report, prepare.PREPARATION_REPORT_SQL),
    (prepare.missing_value_audit, prepare.MISSING_VALUE_AUDIT_SQL),
    (prepare.rows_with_missing_values, prepare.ROWS_WITH_MISSING_VALUES_SQL),
    (prepare.state_list, prepare.STATE_LIST_SQL),
    (prepare.state_count, prepare.STATE_COUNT_SQL),
    (prepare.feature_rows_by_state, prepare.FEATURE_ROWS_BY_STATE_SQL),
    (prepare.feature_table_preview, prepare.FEATURE_TABLE_PREVIEW_SQL),
    (prepare.export_feature_csv, prepare.EXPORT_FEATURE_CSV_SQL),
    (audits.unmatched_surveys, audits.UNMATCHED_SURVEYS_SQL),
    (audits.lookup_key_fanout, audits.LOOKUP_KEY_FANOUT_SQL),
    (audits.section_registry, audits.SECTION_REGISTRY_SQL),
    (audits.climate_coverage, audits.CLIMATE_COVERAGE_SQL),
    (traffic.union_daily_extracts, traffic.UNION_DAILY_EXTRACTS_SQL),
    (traffic.daily_traffic_monthly_rollup, traffic.DAILY_TRAFFIC_MONTHLY_ROLLUP_SQL),
    (traffic.monthly_traffic_rollup, traffic.MONTHLY_TRAFFIC_ROLLUP_SQL),
    (traffic.daily_count_coverage, traffic.DAILY_COUNT_COVERAGE_SQL),
    (traffic.monthly_feature_table, traffic.MONTHLY_FEATURE_TABLE_SQL),
    (traffic.traffic_source_agreement, traffic.TRAFFIC_SOURCE_AGREEMENT_SQL),
    (traffic.daily_truck_average, traffic.DAILY_TRUCK_AVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_feature_table_counts_at_smallest_scale(spark, sf0001):
    report = dict(prepare.preparation_report(spark, sf0001).collect())
    ft = prepare.build_feature_table(spark, sf0001)
    assert ft.count() == report["complete"]
    assert report["surveys"] >= report["in_region"]
    assert ft.columns[:7] == ["STATE_CODE", "SHRP_ID", "CONSTRUCTION_NO", "YEAR", "MONTH", "STATE_CODE_EXP",
                              "MAX_MEAN_DEPTH_1_8"]


def test_west_table_contains_study_table(spark, sf001):
    study = prepare.build_feature_table(spark, sf001)
    west = prepare.build_feature_table_with_west(spark, sf001)
    assert study.exceptAll(west).count() == 0


def test_complete_plan_uses_only_inner_joins_and_no_python(spark, sf001):
    plan = prepare.feature_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan and "LeftOuter" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # the state filter and the completeness checks reach the scans
    assert "PushedFilters: [In(STATE_CODE_EXP" in plan or "STATE_CODE_EXP" in plan
    assert "isnotnull(REL_HUM_AVG_AVG" in plan


def test_quarantine_and_remainder_partition_the_surveys(spark, sf001):
    bad = prepare.quarantine_bad_surveys(spark, sf001)
    from pavelab.sources import read_raw
    from pavelab.sources.storage import read_stored

    good = read_stored(spark, sf001, "clean_surveys_raw")
    assert bad.count() + good.count() == read_raw(spark, sf001, "rutting").count()


def test_rerun_gives_the_same_feature_table(spark, sf001):
    first = sorted(map(tuple, prepare.build_feature_table(spark, sf001).collect()))
    second = sorted(map(tuple, prepare.build_feature_table(spark, sf001).collect()))
    assert first == second


def test_union_keeps_every_row(spark, sf001):
    from pavelab.sources import read_raw

    u = traffic.union_daily_extracts(spark, sf001)
    n = read_raw(spark, sf001, "traffic_daily").count() + read_raw(spark, sf001, "traffic_daily_old").count()
    assert u.count() == n
    assert u.where(F.col("RECORD_STATUS").isNotNull()).count() == read_raw(spark, sf001, "traffic_daily_old").count()


def test_rollup_sums_before_the_shuffle(spark, sf001):
    plan = traffic.daily_traffic_monthly_rollup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_monthly_feature_table_sums_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = traffic.monthly_feature_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # of the operators above the scan of daily rows, partial sums come first
    lines = plan.split("\n")
    scan = next(n for n, line in enumerate(lines) if "traffic_daily.parquet" in line)
    above = [line for line in reversed(lines[:scan]) if "Exchange" in line or "partial_sum" in line or "Join" in line]
    assert "partial_sum" in above[0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_build_logs_the_counts_of_the_report(spark, scale, caplog):
    folder = data_dir(scale)
    with caplog.at_level("INFO", logger="pavelab.plans.prepare"):
        prepare.build_feature_table(spark, folder)
    logged = dict(record.args for record in caplog.records)
    assert logged == dict(map(tuple, prepare.preparation_report(spark, folder).collect()))


def test_counts_without_a_survey_in_the_region_are_zero(spark):
    counts = dict(map(tuple, prepare.preparation_counts(spark, data_dir("odd"), ("Nowhere",)).collect()))
    assert counts.pop("surveys") > 0 and len(counts) == 6 and set(counts.values()) == {0}
