"""Whole jobs: the exploratory profile and the end-to-end study.

Each step's report is written as its own table next to the feature table;
the returned DataFrame indexes them (step, table, rows).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pavelab.plans import models as MJ
from pavelab.plans import prepare as PJ
from pavelab.plans import profile as RJ
from pavelab.sources.storage import write_stored

log = logging.getLogger(__name__)

_INDEX = StructType(
    [StructField("step", StringType()), StructField("table_name", StringType()), StructField("n_rows", LongType())]
)

PROFILE_REPORTS = (
    ("split", RJ.train_test_split),
    ("vif_uncentered", RJ.vif_uncentered),
    ("vif_centered", RJ.vif_centered),
    ("prune_by_vif", RJ.prune_by_vif),
    ("correlation_matrix", RJ.correlation_matrix),
    ("target_correlation", RJ.target_correlation_ranking),
    ("box_stats", RJ.box_stats),
    ("outlier_values", RJ.outlier_values),
    ("feature_target_density", RJ.feature_target_density),
    ("summary_table", RJ.summary_table),
)

MODEL_REPORTS = (
    ("baseline_run", MJ.baseline_model_run),
    ("linear_grid", MJ.elastic_net_grid_search),
    ("linear_coefficients", MJ.linear_coefficients),
    ("linear_run", MJ.linear_model_run),
    ("tree_grid", MJ.tree_grid_search),
    ("tree_run", MJ.tree_model_run),
    ("forest_grid", MJ.forest_grid_search),
    ("forest_run", MJ.forest_model_run),
    ("forest_test_predictions", MJ.forest_test_predictions),
    ("boosted_grid", MJ.boosted_grid_search),
    ("boosted_run", MJ.boosted_model_run),
    ("feature_importances", MJ.feature_importances),
    ("model_comparison", MJ.model_comparison),
)


def _write_reports(spark: SparkSession, data_dir: str, step: str, reports) -> list[tuple]:
    index = []
    for name, job in reports:
        table = f"{step}/{name}"
        path = write_stored(job(spark, data_dir), spark, data_dir, table)
        n = spark.read.parquet(path).count()
        log.info("%s: wrote %s (%d rows)", step, table, n)
        index.append((step, table, n))
    return index


def profile_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, collinearity, correlations, distributions and summary in one run."""
    PJ.feature_table(spark, data_dir)
    return spark.createDataFrame(_write_reports(spark, data_dir, "profile", PROFILE_REPORTS), _INDEX)


def run_full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, profile and model in order, leaving every table behind."""
    ft = PJ.build_feature_table(spark, data_dir)
    index = [("prepare", PJ.FEATURE_TABLE, ft.count())]
    index += _write_reports(spark, data_dir, "prepare", (("preparation_report", PJ.preparation_report),))
    index += _write_reports(spark, data_dir, "profile", PROFILE_REPORTS)
    index += _write_reports(spark, data_dir, "model", MODEL_REPORTS)
    return spark.createDataFrame(index, _INDEX)
