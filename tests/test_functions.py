"""Scalar expressions: id normalization, strict dates, portable hashing."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pavelab.functions import hash_bucket, hash_fold, normalize_id, parse_strict_date, split_hash


def _one_col(spark, values):
    schema = StructType([StructField("v", StringType())])
    return spark.createDataFrame([(v,) for v in values], schema)


def test_normalize_id_pads_trims_and_keeps_long_ids(spark):
    # made-up raw id spellings
    raw = ["7", " 101 ", "A310", "12345", None, "0113\t", "", "  ", "113"]
    got = [r[0] for r in _one_col(spark, raw).select(normalize_id("v")).collect()]
    assert got == ["0007", "0101", "A310", "12345", None, "0113", None, None, "0113"]


def test_strict_date_accepts_only_two_digit_month_and_day(spark):
    # made-up survey dates in good and bad formats
    raw = ["01/05/2003", "1/5/2003", "02/30/2003", "2003-01-05T00:00:00.000", "", None, "12/31/1999"]
    rows = _one_col(spark, raw).select(parse_strict_date("v").cast("string")).collect()
    assert [r[0] for r in rows] == ["2003-01-05", None, None, None, None, None, "1999-12-31"]


@pytest.mark.parametrize("keys", [("a", "b"), ("a",)])
def test_hash_split_matches_python_md5(spark, keys):
    df = spark.createDataFrame([(12, "0113"), (48, "W001"), (1, "A310")], ["a", "b"])
    h = split_hash(keys)
    got = df.select(*keys, hash_bucket(h).alias("bucket"), hash_fold(h).alias("fold")).collect()
    for r in got:
        text = "|".join(["42"] + [str(r[k]) for k in keys])
        digest = hashlib.md5(text.encode()).hexdigest()
        assert r["bucket"] == int(digest[:8], 16) % 100
        assert r["fold"] == int(digest[8:16], 16) % 5


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("int").alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    h = split_hash(("a", "b"))
    one = sorted(df.coalesce(1).select("a", hash_bucket(h)).collect())
    many = sorted(df.repartition(13).select("a", hash_bucket(h)).collect())
    assert one == many


def test_lenient_dates_accept_short_month_and_day(spark):
    from pavelab.functions import parse_lenient_date

    raw = ["01/05/2003", "1/5/2003", "02/30/2003", "2003-01-05"]
    rows = _one_col(spark, raw).select(parse_lenient_date("v").cast("string")).collect()
    assert [r[0] for r in rows] == ["2003-01-05", "2003-01-05", None, None]


def test_unpadded_fact_ids_miss_padded_lookups(spark):
    from pavelab.operators.clean import clean_surveys

    # a made-up survey row whose id lost its leading zero
    df = spark.createDataFrame(
        [(48, "Texas", " 101", 1, "01/05/2003", 3.0)],
        "STATE_CODE int, STATE_CODE_EXP string, SHRP_ID string, CONSTRUCTION_NO int, SURVEY_DATE string, "
        "MAX_MEAN_DEPTH_1_8 double",
    )
    assert clean_surveys(df).first().SHRP_ID == "0101"
    assert clean_surveys(df, pad_ids=False).first().SHRP_ID == "101"


def test_suffix_conflicts_renames_only_clashing_columns(spark):
    from pavelab.operators.integrate import suffix_conflicts

    left = spark.createDataFrame([(1, "a", 2.0)], ["k", "name", "x"])
    right = spark.createDataFrame([(1, "b", 3)], ["k", "name", "y"])
    assert suffix_conflicts(left, right, ["k"]).columns == ["k", "name_right", "y"]
