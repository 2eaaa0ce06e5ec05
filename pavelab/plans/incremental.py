"""Add survey batches to a stored feature table without rebuilding it.

The table is partitioned by ``batch_id``. Applying a batch computes only
that batch's feature rows (against the current lookup tables) and replaces
exactly its own partition folder, so replaying a batch after a stop leaves
the table unchanged, and an empty batch clears its old rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.operators.integrate import enrich_complete, region_surveys
from pavelab.sources import load_raw_tables


def batch_feature_rows(spark: SparkSession, lookups_dir: str, surveys: DataFrame, states=P.STUDY_STATES) -> DataFrame:
    raw = load_raw_tables(spark, lookups_dir)
    return enrich_complete(region_surveys(surveys, states), raw.climate, raw.grid_section, raw.traffic_annual)


def build_from_batch(spark: SparkSession, lookups_dir: str, surveys: DataFrame, batch_id: int, table_path: str) -> None:
    """Start the table afresh from one batch (replaces every partition)."""
    rows = batch_feature_rows(spark, lookups_dir, surveys).withColumn("batch_id", F.lit(batch_id))
    rows.write.mode("overwrite").partitionBy("batch_id").parquet(table_path)


def apply_batch(spark: SparkSession, lookups_dir: str, surveys: DataFrame, batch_id: int, table_path: str) -> None:
    """Merge one batch: its partition is rewritten, the others are untouched."""
    rows = batch_feature_rows(spark, lookups_dir, surveys)
    rows.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def read_batched(spark: SparkSession, table_path: str) -> DataFrame:
    t = spark.read.option("basePath", table_path).parquet(table_path)
    return t.select(*P.FEATURE_TABLE_COLUMNS, F.col("batch_id").cast("int").alias("batch_id"))
