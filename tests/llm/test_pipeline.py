"""The stages run one after another, also on odd and on no documents."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_pack_all_that_is_left(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, odd)
        out.write.parquet(f"{tmp_path}/{n}")
        after = spark.read.parquet(f"{tmp_path}/{n}")
        if n < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns
            assert 0 < after.count() <= docs.count()
            docs = after
    assert after.where(F.col("start") == 0).count() == docs.count()
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), odd).count() == 0
