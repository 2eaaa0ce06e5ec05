"""Portable train/test split and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.functions import hash_bucket, hash_fold, split_hash


def label_split(
    df: DataFrame,
    keys: Sequence[str] = P.ROW_KEYS,
    seed: int = P.SPLIT_SEED,
    train_buckets: int = P.TRAIN_BUCKETS,
    folds: int = P.N_FOLDS,
) -> DataFrame:
    """Add ``bucket``, ``split`` ('train' / 'test') and ``fold`` columns.

    The label depends only on the key values, never on partitioning, so
    reruns, other engines and other cluster sizes agree; equal keys always
    share a side and a fold.
    """
    h = split_hash(keys, seed)
    return (
        df.withColumn("_h", h)
        .withColumn("bucket", hash_bucket(F.col("_h")))
        .withColumn("split", F.when(F.col("bucket") < train_buckets, "train").otherwise("test"))
        .withColumn("fold", hash_fold(F.col("_h"), folds))
        .drop("_h")
    )


def train_rows(df: DataFrame, **kw) -> DataFrame:
    return label_split(df, **kw).where(F.col("split") == "train")


def test_rows(df: DataFrame, **kw) -> DataFrame:
    return label_split(df, **kw).where(F.col("split") == "test")


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = P.SPLIT_SEED) -> list[DataFrame]:
    """Row-level random split; sizes and membership depend on partitioning."""
    return df.randomSplit(list(weights), seed)
