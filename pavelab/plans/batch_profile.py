"""Keep the profile of the training rows current while batches of surveys arrive."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.operators.collinearity import correlation_frame, ranked_vif_frame, vif_from_moments
from pavelab.operators.sampling import label_split
from pavelab.operators.summaries import SUMMARY, merged_moments, merged_ranges, summarize
from pavelab.sources.storage import save_table, stored_path

SUMMARIES = "training_summaries"


def summarize_batch(spark: SparkSession, data_dir: str, feature_rows: DataFrame, batch_id: int) -> None:
    """Store the summary of a batch's training rows. A batch that is applied again replaces its own summary."""
    train = label_split(feature_rows).where("split = 'train'")
    summary = summarize(train, P.PROFILED)
    summary.write.mode("overwrite").parquet(f"{stored_path(spark, data_dir, SUMMARIES)}/batch_id={batch_id}")


def profile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each summarized batch and, as ``batch_id`` 0, all of them together; no survey is read.

    One row for each batch with training rows and each variable: count, mean, deviation, range, approximate quartiles and
    correlation with the target. Also stores ``correlation_matrix`` and ``vif_uncentered`` of all training rows so far.
    """
    folder = stored_path(spark, data_dir, SUMMARIES)
    stored = spark.read.schema(f"{SUMMARY}, batch_id int").option("basePath", folder).parquet(folder)
    p, target = len(P.PROFILED), P.PROFILED.index(P.TARGET)
    rows = []

    def report(batch_id: int, moments) -> None:
        if moments.n:
            columns = zip(P.PROFILED, moments.means.tolist(), moments.deviations(), moments.correlations(target), strict=True)
            rows.extend((batch_id, name, moments.n, *values) for name, *values in columns)

    # a batch sends one small matrix, and only one is held at a time
    total = merged_moments([], p)
    for s in stored.select("batch_id", "n", "means", "covariances").toLocalIterator():
        own = merged_moments([s], p)
        report(s.batch_id, own)
        total = total + own
    report(0, total)
    save_table(correlation_frame(spark, P.PROFILED, total.covariances), data_dir, "correlation_matrix")
    features = [P.PROFILED.index(f) for f in P.FEATURES]
    factors = vif_from_moments(total.products()[np.ix_(features, features)], zero_diagonal=np.inf)
    save_table(ranked_vif_frame(spark, P.FEATURES, factors), data_dir, "vif_uncentered")

    moments = spark.createDataFrame(rows, "batch_id int, feature string, n long, mean double, std double, r_target double")
    both = stored.unionByName(stored.withColumn("batch_id", F.lit(0)))
    return moments.join(merged_ranges(both, P.PROFILED, "batch_id"), ["batch_id", "feature"]).select(
        "batch_id", "feature", "n", "mean", "std", "min", "max", "q1", "median", "q3", "r_target"
    )
