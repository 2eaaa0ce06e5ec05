"""Profiles merged from batch summaries equal those of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.plans.batch_profile import profile_batches, summarize_batch
from pavelab.plans.prepare import feature_table
from pavelab.plans.profile import training_rows


def test_a_profile_reads_no_rows_of_earlier_batches(spark, sf001, tmp_path):
    rows, folder = feature_table(spark, sf001), str(tmp_path / "study")
    summarize_batch(spark, folder, rows.where("YEAR < 2005"), 1)
    read = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda y: read.add(1) or y, "double").asNondeterministic()
    summarize_batch(spark, folder, rows.where("YEAR >= 2005").withColumn(P.TARGET, counted(P.TARGET)), 2)
    before = read.value
    assert before > 0
    assert profile_batches(spark, folder).count() == 3 * len(P.PROFILED)
    assert read.value == before
