"""Profiling jobs over the training rows of the stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pavelab import presets as P
from pavelab.functions import is_complete
from pavelab.operators import collinearity as C
from pavelab.operators import profile as PR
from pavelab.operators.sampling import label_split
from pavelab.plans.prepare import feature_table
from pavelab.plans.sql_common import FT_COLUMNS_SQL, PREP_CTES

ROW_KEYS = list(P.ROW_KEYS)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_split(feature_table(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table rows on the training side of the portable split."""
    return labelled_rows(spark, data_dir).where(F.col("split") == "train")


def held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(spark, data_dir).where(F.col("split") == "test")


# ------------------------------------------------------------------ split

def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature-table row with its hash bucket and side."""
    return labelled_rows(spark, data_dir).select(*P.FEATURE_TABLE_COLUMNS, "bucket", "split")


TRAIN_TEST_SPLIT_SQL = PREP_CTES + f"""SELECT {FT_COLUMNS_SQL}, bucket,
  CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM labelled"""


def section_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by road section: every section lands on exactly one side."""
    ft = feature_table(spark, data_dir)
    per_section = ft.groupBy(*P.SECTION_KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    labelled = label_split(per_section, keys=P.SECTION_KEYS)
    return labelled.select(*P.SECTION_KEYS, "bucket", "split", "n_rows")


SECTION_GROUPED_SPLIT_SQL = PREP_CTES + """SELECT STATE_CODE, SHRP_ID, bucket,
  CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split, n_rows FROM (
  SELECT STATE_CODE, SHRP_ID, count(*) AS n_rows,
    CAST(CAST(('0x' || substr(md5(concat_ws('|', '42', STATE_CODE, SHRP_ID)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM feature_table GROUP BY STATE_CODE, SHRP_ID)"""


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of each distinct training key."""
    return training_rows(spark, data_dir).groupBy(*ROW_KEYS, "fold").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )


FOLD_ASSIGNMENT_SQL = PREP_CTES + """SELECT STATE_CODE, SHRP_ID, CONSTRUCTION_NO, YEAR, MONTH, fold,
  count(*) AS n_rows FROM train GROUP BY ALL"""


def target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rut depth over training rows: the constant baseline's prediction."""
    return training_rows(spark, data_dir).agg(
        F.avg(P.TARGET).alias("mean_target"), F.count(F.lit(1)).cast("bigint").alias("n_train")
    )


TARGET_MEAN_SQL = PREP_CTES + "SELECT avg(MAX_MEAN_DEPTH_1_8) AS mean_target, count(*) AS n_train FROM train"


# ----------------------------------------------------------- distributions

_PROFILED_CAST = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in P.PROFILED)
_FEATURE_CAST = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in P.FEATURES)
LONG_PROFILED = PREP_CTES + f""", long AS (
  UNPIVOT (SELECT {_PROFILED_CAST} FROM train) ON {", ".join(P.PROFILED)} INTO NAME feature VALUE value)
"""


def feature_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact discrete quartiles of the 21 profiled variables."""
    return PR.exact_quartiles(training_rows(spark, data_dir), P.PROFILED)


FEATURE_QUARTILES_EXACT_SQL = LONG_PROFILED + """, ranked AS (
  SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY feature) AS n
  FROM long)
SELECT feature, min(value) FILTER (WHERE le >= 0.25 * n) AS q1,
  min(value) FILTER (WHERE le >= 0.5 * n) AS median, min(value) FILTER (WHERE le >= 0.75 * n) AS q3
FROM ranked GROUP BY feature"""


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (observed values, rank error within 0.01 n)."""
    return PR.approx_quartiles(training_rows(spark, data_dir), P.PROFILED)


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each profiled variable."""
    return PR.value_ranges(training_rows(spark, data_dir), P.PROFILED)


VALUE_RANGES_SQL = LONG_PROFILED + "SELECT feature, min(value) AS min_value, max(value) AS max_value FROM long GROUP BY feature"


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, interquartile range, min and max, rounded to 3 places."""
    return PR.summary_table(training_rows(spark, data_dir), P.PROFILED)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated quartiles, whisker ends and outlier counts."""
    return PR.box_stats(training_rows(spark, data_dir), P.PROFILED)


BOX_STATS_SQL = LONG_PROFILED + """, q AS (
  SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM long GROUP BY feature),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.feature, any_value(q1), any_value(median), any_value(q3),
  min(value) FILTER (WHERE value >= lf) AS lo, max(value) FILTER (WHERE value <= hf) AS hi,
  count(*) FILTER (WHERE value < lf OR value > hf) AS n_outliers
FROM long JOIN f ON f.feature = long.feature GROUP BY f.feature"""


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training values beyond the box-plot fences, with their row keys."""
    return PR.outlier_values(training_rows(spark, data_dir), P.PROFILED, ROW_KEYS)


OUTLIER_VALUES_SQL = PREP_CTES + f""", long AS (
  UNPIVOT (SELECT STATE_CODE, SHRP_ID, CONSTRUCTION_NO, YEAR, MONTH, {_PROFILED_CAST} FROM train)
  ON {", ".join(P.PROFILED)} INTO NAME feature VALUE value),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY feature)
SELECT long.feature, value, STATE_CODE, SHRP_ID, CONSTRUCTION_NO, YEAR, MONTH
FROM long JOIN q ON q.feature = long.feature
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)"""


def feature_target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of training rows on a 20 x 20 feature-versus-target grid."""
    return PR.feature_target_density(training_rows(spark, data_dir), P.FEATURES, P.TARGET, 20)


FEATURE_TARGET_DENSITY_SQL = PREP_CTES + f""", long AS (
  UNPIVOT (SELECT CAST(MAX_MEAN_DEPTH_1_8 AS DOUBLE) AS y, {_FEATURE_CAST} FROM train)
  ON {", ".join(P.FEATURES)} INTO NAME feature VALUE value),
r AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature),
t AS (SELECT min(y) AS tlo, max(y) AS thi FROM long)
SELECT long.feature,
  CAST(CASE WHEN hi = lo THEN 1 WHEN value >= hi THEN 20 ELSE floor((value - lo) / (hi - lo) * 20) + 1 END AS INTEGER) AS x_bin,
  CAST(CASE WHEN thi = tlo THEN 1 WHEN y >= thi THEN 20 ELSE floor((y - tlo) / (thi - tlo) * 20) + 1 END AS INTEGER) AS y_bin,
  count(*) AS n
FROM long JOIN r ON r.feature = long.feature, t GROUP BY ALL"""


def unpivot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (target, feature, value) row per training row and feature."""
    return PR.unpivot(training_rows(spark, data_dir), P.FEATURES, [P.TARGET])


UNPIVOT_FEATURES_SQL = PREP_CTES + f"""SELECT MAX_MEAN_DEPTH_1_8, feature, value FROM (
  UNPIVOT (SELECT MAX_MEAN_DEPTH_1_8, {_FEATURE_CAST} FROM train)
  ON {", ".join(P.FEATURES)} INTO NAME feature VALUE value)"""


# ------------------------------------------------------------- collinearity

def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of all 441 ordered pairs of profiled variables."""
    return C.correlation_matrix(training_rows(spark, data_dir), P.PROFILED)


_CORR_PAIRS = "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN "
    + ("1.0" if a == b else f"greatest(least(covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b})), 1.0), -1.0)")
    + " END AS r FROM t"
    for a in P.PROFILED
    for b in P.PROFILED
)
CORRELATION_MATRIX_SQL = PREP_CTES + f", t AS (SELECT {_PROFILED_CAST} FROM train)\n" + _CORR_PAIRS


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by |r| with rut depth; ties by name, nulls last."""
    from pyspark.sql import Window

    corr = C.correlation_matrix(training_rows(spark, data_dir), P.PROFILED)
    r = corr.where((F.col("col_a") == P.TARGET) & (F.col("col_b") != P.TARGET)).select(
        F.col("col_b").alias("feature"), "r", F.abs("r").alias("abs_r")
    )
    w = Window.orderBy(F.col("abs_r").desc_nulls_last(), F.col("feature"))
    # 20 rows: a global window is fine here.
    return r.withColumn("rank", F.row_number().over(w).cast("int"))


TARGET_CORRELATION_RANKING_SQL = PREP_CTES + f", t AS (SELECT {_PROFILED_CAST} FROM train),\nc AS (" + "\nUNION ALL ".join(
    f"SELECT '{b}' AS feature, CASE WHEN var_pop({P.TARGET}) > 0 AND var_pop({b}) > 0 THEN "
    f"greatest(least(covar_pop({P.TARGET}, {b}) / sqrt(var_pop({P.TARGET}) * var_pop({b})), 1.0), -1.0) END AS r FROM t"
    for b in P.FEATURES
) + """)
SELECT feature, r, abs(r) AS abs_r,
  CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM c"""


def vif_uncentered(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIF of each feature on the others without a constant, largest first."""
    train = training_rows(spark, data_dir)
    return C.ranked_vif_frame(spark, P.FEATURES, C.vif(train, P.FEATURES, centered=False))


def vif_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook VIF (intercept included), largest first."""
    train = training_rows(spark, data_dir)
    return C.ranked_vif_frame(spark, P.FEATURES, C.vif(train, P.FEATURES, centered=True))


def prune_by_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep features with uncentered VIF <= 5, from one computation."""
    return C.prune_once(spark, training_rows(spark, data_dir), P.FEATURES, 5.0)


def prune_by_vif_stepwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the largest-VIF feature until all are <= 5."""
    return C.prune_stepwise(spark, training_rows(spark, data_dir), P.FEATURES, 5.0)


# ------------------------------------------------------------ model inputs

def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the 12 linear features."""
    return PR.column_moments(training_rows(spark, data_dir), P.LINEAR_FEATURES)


STANDARDIZE_FEATURES_SQL = PREP_CTES + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS std FROM train"
    for c in P.LINEAR_FEATURES
)


def feature_array(df: DataFrame, features=P.FEATURES):
    """The features as one ordered array<double>; a null or NaN fails the job."""
    arr = F.array(*[F.col(c).cast("double") for c in features]).cast(ArrayType(DoubleType()))
    return F.when(
        is_complete(df, features), arr
    ).otherwise(F.raise_error(F.lit("feature vector has a null or NaN value")).cast(ArrayType(DoubleType())))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their 20 features packed in one ordered array."""
    train = training_rows(spark, data_dir)
    return train.select(*ROW_KEYS, P.TARGET, feature_array(train).alias("features"))


_FEATURE_LIST = ", ".join(f"CAST({c} AS DOUBLE)" for c in P.FEATURES)
ASSEMBLE_FEATURE_VECTORS_SQL = PREP_CTES + f"""SELECT STATE_CODE, SHRP_ID, CONSTRUCTION_NO, YEAR, MONTH,
  MAX_MEAN_DEPTH_1_8, [{_FEATURE_LIST}] AS features FROM train"""
