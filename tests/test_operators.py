"""Small hand-made cases for the generic operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.functions import is_complete, null_count, row_total
from pavelab.operators.clean import in_states
from pavelab.operators.integrate import enrich_complete, enrich_outer, merge_outer, region_surveys
from pavelab.operators.sampling import label_split, random_split
from pavelab.operators.traffic import rollup_period, union_evolving
from pavelab.sources import load_raw_tables


def test_one_sided_month_gives_one_row_with_nulls(spark):
    a = spark.createDataFrame([(1, 2000, 1, 5.0)], "MERRA_ID bigint, YEAR int, MONTH int, x double")
    b = spark.createDataFrame(
        [(1, 2000, 1, 7.0), (1, 2000, 1, 8.0), (2, 2001, 2, 9.0)], "MERRA_ID bigint, YEAR int, MONTH int, y double"
    )
    rows = sorted(merge_outer([a, b], ["MERRA_ID", "YEAR", "MONTH"]).collect())
    # repeated keys multiply; a key only in b keeps a's measure null
    assert [tuple(r) for r in rows] == [(1, 2000, 1, 5.0, 7.0), (1, 2000, 1, 5.0, 8.0), (2, 2001, 2, None, 9.0)]


def test_drifting_extracts_stack_by_name_and_total_is_null(spark):
    first = spark.createDataFrame([(1, 2)], "a int, b int")
    second = spark.createDataFrame([(3, 4)], "b int, c int")
    stacked = union_evolving([first, second])
    assert stacked.columns == ["a", "b", "c"]
    rows = stacked.select(row_total(["a", "b", "c"]).alias("t")).collect()
    assert [r.t for r in rows] == [None, None]


def test_rollup_sums_ignore_nulls_and_keep_sentinels(spark):
    df = spark.createDataFrame(
        [(1, " 7", 2000, 1, 5, None), (1, "0007", 2000, 1, -1, None), (1, "7", 2000, 1, None, None)],
        "STATE_CODE int, SHRP_ID string, YEAR int, MONTH int, c1 int, c2 int",
    )
    out = rollup_period(df, ["STATE_CODE", "SHRP_ID", "YEAR", "MONTH"], ["c1", "c2"]).collect()
    assert len(out) == 1 and out[0].SHRP_ID == "0007"
    assert (out[0].c1, out[0].c2, out[0].TOTAL_VOLUME) == (4, None, None)


def test_missing_counts_ignore_nan_but_completeness_does_not(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    rows = df.select(null_count(["x"]).alias("n"), is_complete(df, ["x"]).alias("ok")).collect()
    assert [r.n for r in rows] == [0, 0, 1]
    assert [r.ok for r in rows] == [True, False, False]


def test_region_filter_is_exact(spark):
    # made-up state spellings as they occur in raw exports
    df = spark.createDataFrame([("Texas",), ("texas",), ("Texas ",), ("Utah",), (None,)], "s string")
    assert [r.s for r in df.where(in_states("s", ["Texas", "Ohio"])).collect()] == ["Texas"]


def test_hash_split_is_near_80_20_and_random_split_is_complete(spark):
    df = spark.range(5000).select(
        (F.col("id") % 50).cast("int").alias("STATE_CODE"), F.col("id").cast("string").alias("SHRP_ID"),
        F.lit(1).alias("CONSTRUCTION_NO"), F.lit(2000).alias("YEAR"), F.lit(1).alias("MONTH"),
    )
    share = label_split(df).where(F.col("split") == "train").count() / 5000
    assert abs(share - 0.8) < 0.03
    folds = {r.fold for r in label_split(df).select("fold").distinct().collect()}
    assert folds == {0, 1, 2, 3, 4}
    parts = random_split(df)
    assert sum(p.count() for p in parts) == 5000


def test_stage_counts_on_a_tiny_study(spark, tmp_path):
    from pavelab import presets as P
    from pavelab.plans.prepare import preparation_counts
    from pavelab.sources.tables import RAW_SCHEMAS

    # made-up tables: section 0001 has two traffic rows for its year, one
    # with a missing class; section 0002 has no bridge row; one date is bad
    classes = list(range(10, 20))
    tables = {
        "rutting": [
            (48, "Texas", "0001", 1, "01/05/2003", 3.0),
            (48, "Texas", "0002", 1, "02/05/2003", 4.0),
            (48, "Texas", "0001", 1, "2003-01-05", 5.0),
        ],
        "grid_section": [(1, 48, "1", None, None, None)],
        "humidity": [(1, 2003, 1, 60.0)],
        "precipitation": [(1, 2003, 1, 10.0, 2.0, 3)],
        "solar": [(1, 2003, 1, 40.0, 200.0)],
        "temperature": [(1, 2003, 1, 5.0, 0.0, 2)],
        "wind": [(1, 2003, 1, 3.0)],
        "traffic_annual": [
            (48, "Texas", "1", 1, 2003, *classes),
            (48, "Texas", "0001", 1, 2003, *classes[:-1], None),
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    counts = dict(preparation_counts(spark, str(tmp_path), P.STUDY_STATES).collect())
    assert counts == {
        "surveys": 3, "in_region": 3, "with_climate": 3, "with_traffic": 4,
        "missing_climate": 2, "missing_traffic": 3, "complete": 1,
    }


def test_joins_send_no_growing_table_through_the_driver(spark, sf0001):
    raw = load_raw_tables(spark, sf0001)
    surveys = region_surveys(raw.rutting, P.STUDY_STATES)
    sides = raw.climate, raw.grid_section, raw.traffic_annual
    for rows in (enrich_complete(surveys, *sides), *enrich_outer(surveys, *sides)):
        assert "BroadcastExchange" not in rows._jdf.queryExecution().executedPlan().toString()
