"""Modelling jobs: baseline, penalized linear, tree, forest and boosted.

All families share one portable split and one fold assignment, so their
errors are comparable. A search result is stored next to the feature table
under a digest of its training rows, so the report, importance and
prediction jobs, in this run or a later one, do not repeat the grid search.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pavelab import presets as P
from pavelab.operators import models as M
from pavelab.operators.collinearity import prune_stepwise
from pavelab.operators.integrate import complete_rows, normalized_traffic
from pavelab.operators.sampling import label_split
from pavelab.plans.prepare import feature_table
from pavelab.plans.profile import held_out_rows, training_rows
from pavelab.plans.sql_common import PREP_CTES
from pavelab.plans.traffic import MONTHLY_TRUCK_CLASSES, monthly_feature_table
from pavelab.sources import read_raw
from pavelab.sources.storage import stored_path

GRIDS = {
    "linear": P.LINEAR_GRID,
    "tree": P.TREE_GRID,
    "forest": P.FOREST_GRID,
    "boosted": P.BOOSTED_GRID,
}
FEATURES_OF = {
    "linear": P.LINEAR_FEATURES,
    "tree": P.FEATURES,
    "forest": P.FEATURES,
    "boosted": P.FEATURES,
}
# Tasks that choose splits: the cluster's task slots, at most this many.
MAX_SEARCH_PARALLELISM = 16
# Bump when the way fits are made changes, so stored searches are redone.
SEARCH_VERSION = 5

# by the folder that is named after the digest of the training rows
_searches: dict[str, M.SearchResult] = {}


def _model_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return fit_input(training_rows(spark, data_dir), held_out_rows(spark, data_dir))


def fit_input(train: DataFrame, test: DataFrame, features: Sequence[str] = P.FEATURES) -> tuple[DataFrame, DataFrame]:
    """The columns that fits need, the training rows in an order that repeats."""
    cols = list(P.ROW_KEYS) + [P.TARGET] + list(features) + ["fold"]
    return M.stable_order(train.select(*cols), M.fit_partitions(train.count())), test.select(*cols)


def _fingerprint(train: DataFrame, family: str, features: Sequence[str]) -> str:
    """Digest of the training rows (order-free), the grid and the seed.

    One aggregation: the row count and the sum of 64-bit row hashes (summed
    as decimals, so it cannot overflow).
    """
    h = F.xxhash64(*train.columns).cast("decimal(20,0)")
    n, total = train.agg(F.count(F.lit(1)), F.sum(h)).first()
    spec = json.dumps(
        [SEARCH_VERSION, family, features, GRIDS[family], P.MODEL_SEED, P.TARGET], sort_keys=True
    )
    return hashlib.md5(f"{n}|{total}|{spec}".encode()).hexdigest()[:16]


def _load_search(spark: SparkSession, path: str) -> M.SearchResult | None:
    try:
        report = json.loads(spark.read.text(f"{path}/report").first()[0])
    except AnalysisException:
        return None
    model = PipelineModel.load(f"{path}/model")
    return M.SearchResult(
        report["family"], report["settings"], report["cv_rmse"], report["best_index"], model, report["extra"]
    )


def _save_search(spark: SparkSession, path: str, r: M.SearchResult) -> None:
    # The model goes first; the report written after it marks the search done.
    r.model.write().overwrite().save(f"{path}/model")
    report = json.dumps(
        {
            "family": r.family,
            "settings": r.settings,
            "cv_rmse": r.cv_rmse,
            "best_index": r.best_index,
            "extra": r.extra,
        }
    )
    spark.createDataFrame([(report,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/report")


def search(spark: SparkSession, data_dir: str, family: str) -> M.SearchResult:
    """Cross-validated grid search of one family, refitted on all training rows.

    The result (best refitted pipeline and the grid's metrics) is stored
    under a digest of the training rows, grid and seed: a later run over the
    same rows loads it instead of searching again, and any change to the
    rows or the grid searches afresh.
    """
    return search_rows(spark, data_dir, family, *_model_input(spark, data_dir), FEATURES_OF[family])


def _search_path(spark: SparkSession, data_dir: str, family: str, train: DataFrame, features: Sequence[str]) -> str:
    return stored_path(spark, data_dir, f"model_search/{family}-{_fingerprint(train, family, features)}")


def saved_model_path(spark: SparkSession, data_dir: str, family: str) -> str:
    """Where a family's search saved its refitted winner; searched first if it was not yet."""
    train, _ = _model_input(spark, data_dir)
    path = _search_path(spark, data_dir, family, train, FEATURES_OF[family])
    if _load_search(spark, path) is None:
        search(spark, data_dir, family)
    return f"{path}/model"


def saved_model(spark: SparkSession, data_dir: str, family: str) -> PipelineModel:
    """The refitted winner of a family's search, as it was saved."""
    return PipelineModel.load(saved_model_path(spark, data_dir, family))


def search_rows(
    spark: SparkSession, data_dir: str, family: str, train: DataFrame, test: DataFrame, features: Sequence[str]
) -> M.SearchResult:
    """The same search on given rows and features, stored with the tables of ``data_dir``."""
    path = _search_path(spark, data_dir, family, train, features)
    result = _searches.get(path) or _load_search(spark, path)
    if result is None:
        result = M.tune(
            train, family, features, P.TARGET, GRIDS[family],
            seed=P.MODEL_SEED,
            parallelism=max(2, min(MAX_SEARCH_PARALLELISM, spark.sparkContext.defaultParallelism)),
        )
        _save_search(spark, path, result)
    _searches[path] = result
    # the held-out rows are no part of the digest, so their errors are always computed
    measures = {
        "test_rmse": M.rmse(result.model.transform(test), P.TARGET), "n_train": train.count(), "n_test": test.count()
    }
    return replace(result, extra=result.extra | measures)


_RUN_SCHEMA = StructType(
    [
        StructField("family", StringType()),
        StructField("settings", StringType()),
        StructField("n_train", LongType()),
        StructField("n_test", LongType()),
        StructField("cv_rmse", DoubleType()),
        StructField("test_rmse", DoubleType()),
    ]
)


def _run_row(r: M.SearchResult) -> tuple:
    return (
        r.family,
        M.settings_text(r.best_settings),
        r.extra["n_train"],
        r.extra["n_test"],
        r.best_cv_rmse,
        r.extra["test_rmse"],
    )


def _model_run(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    return spark.createDataFrame([_run_row(search(spark, data_dir, family))], _RUN_SCHEMA)


def _grid_report(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    r = search(spark, data_dir, family)
    names = list(GRIDS[family])
    fields = [StructField("setting_no", IntegerType())]
    for n in names:
        v = GRIDS[family][n][0]
        t = StringType() if isinstance(v, str) else (IntegerType() if isinstance(v, int) else DoubleType())
        fields.append(StructField(n, t))
    fields += [StructField("cv_rmse", DoubleType()), StructField("best", BooleanType())]
    rows = [
        (i + 1, *[s[n] for n in names], r.cv_rmse[i], i == r.best_index)
        for i, s in enumerate(r.settings)
    ]
    return spark.createDataFrame(rows, StructType(fields))


# ----------------------------------------------------------------- baseline

def _baseline(train: DataFrame, test: DataFrame) -> dict:
    stats = train.agg(F.avg(P.TARGET).alias("m"), F.count(F.lit(1)).alias("n")).first()
    err = F.col(P.TARGET) - F.lit(stats["m"])
    t = test.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n")).first()
    folds = M.baseline_fold_errors(train, P.TARGET)
    cv = folds.select("cv_rmse").first()[0]
    return {"mean": stats["m"], "n_train": stats["n"], "n_test": t["n"], "test_rmse": t["rmse"], "cv_rmse": cv}


def mean_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with the training mean as its prediction."""
    mean = training_rows(spark, data_dir).agg(F.avg(P.TARGET)).first()[0]
    test = held_out_rows(spark, data_dir)
    return test.select(*P.ROW_KEYS, P.TARGET, F.lit(mean).cast("double").alias("prediction"))


MEAN_BASELINE_PREDICTIONS_SQL = PREP_CTES + """SELECT STATE_CODE, SHRP_ID, CONSTRUCTION_NO, YEAR, MONTH,
  MAX_MEAN_DEPTH_1_8, (SELECT avg(MAX_MEAN_DEPTH_1_8) FROM train) AS prediction FROM test"""


def baseline_cv_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold CV error of predicting the other folds' mean."""
    return M.baseline_fold_errors(training_rows(spark, data_dir), P.TARGET)


_BASELINE_FOLDS_SQL = """, f AS (
  SELECT fold, count(*) AS n_rows, sum(MAX_MEAN_DEPTH_1_8) AS s FROM train GROUP BY fold),
o AS (SELECT fold, n_rows, ((SELECT sum(s) FROM f) - s) / ((SELECT sum(n_rows) FROM f) - n_rows) AS other FROM f),
e AS (
  SELECT o.fold, o.n_rows, sqrt(avg((t.MAX_MEAN_DEPTH_1_8 - o.other) ^ 2)) AS fold_rmse
  FROM train t JOIN o ON o.fold = t.fold GROUP BY o.fold, o.n_rows)
"""
BASELINE_CV_ERROR_SQL = PREP_CTES + _BASELINE_FOLDS_SQL + "SELECT fold, n_rows, fold_rmse, avg(fold_rmse) OVER () AS cv_rmse FROM e"


def baseline_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV and held-out error of the constant training-mean predictor."""
    b = _baseline(training_rows(spark, data_dir), held_out_rows(spark, data_dir))
    schema = StructType([f for f in _RUN_SCHEMA.fields if f.name != "settings"])
    return spark.createDataFrame(
        [("baseline", b["n_train"], b["n_test"], b["cv_rmse"], b["test_rmse"])], schema
    )


BASELINE_MODEL_RUN_SQL = PREP_CTES + _BASELINE_FOLDS_SQL + """SELECT 'baseline' AS family,
  (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
  (SELECT avg(fold_rmse) FROM e) AS cv_rmse,
  (SELECT sqrt(avg((MAX_MEAN_DEPTH_1_8 - (SELECT avg(MAX_MEAN_DEPTH_1_8) FROM train)) ^ 2)) FROM test) AS test_rmse"""


# ------------------------------------------------------------------- linear

def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized least squares on the 12 standardized linear features."""
    train, _ = _model_input(spark, data_dir)
    model = M.fit_single(train, "linear", P.LINEAR_FEATURES, P.TARGET, {"reg_param": 0.0, "elastic_net_param": 0.0})
    lr = M.regressor_stage(model)
    rows = [(f, float(c)) for f, c in zip(P.LINEAR_FEATURES, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    schema = StructType([StructField("feature", StringType()), StructField("coefficient", DoubleType())])
    return spark.createDataFrame(rows, schema)


def elastic_net_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV error of the 15 penalized linear settings; the best is flagged."""
    r = search(spark, data_dir, "linear")
    rows = [
        (i + 1, float(s["reg_param"]), float(s["elastic_net_param"]), r.cv_rmse[i], i == r.best_index)
        for i, s in enumerate(r.settings)
    ]
    schema = StructType(
        [
            StructField("setting_no", IntegerType()),
            StructField("reg_param", DoubleType()),
            StructField("elastic_net_param", DoubleType()),
            StructField("cv_rmse", DoubleType()),
            StructField("best", BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the refitted best linear model, largest first."""
    r = search(spark, data_dir, "linear")
    lr = M.regressor_stage(r.model)
    coefs = [float(c) for c in lr.coefficients.toArray()]
    order = sorted(range(len(coefs)), key=lambda i: (-abs(coefs[i]), P.LINEAR_FEATURES[i]))
    rank = {i: k + 1 for k, i in enumerate(order)}
    rows = [
        (P.LINEAR_FEATURES[i], coefs[i], abs(coefs[i]), rank[i], float(lr.intercept))
        for i in range(len(coefs))
    ]
    schema = StructType(
        [
            StructField("feature", StringType()),
            StructField("coefficient", DoubleType()),
            StructField("abs_coefficient", DoubleType()),
            StructField("rank", IntegerType()),
            StructField("intercept", DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def linear_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit and test the penalized linear model."""
    return _model_run(spark, data_dir, "linear")


# -------------------------------------------------------------------- trees

def tree_stump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best split of the training rows on MONTH by squared error.

    Sums per month (at most 12 groups after a partial aggregation) are
    accumulated in month order; each candidate's error comes from the side
    counts, sums and sums of squares.
    """
    y = F.col(P.TARGET)
    per_month = training_rows(spark, data_dir).groupBy("MONTH").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q")
    )
    # At most twelve rows from here on.
    upto = Window.orderBy("MONTH").rowsBetween(Window.unboundedPreceding, 0)
    everyone = Window.partitionBy()
    cum = per_month.select(
        "MONTH",
        F.sum("n").over(upto).alias("nl"),
        F.sum("s").over(upto).alias("sl"),
        F.sum("q").over(upto).alias("ql"),
        F.sum("n").over(everyone).alias("nt"),
        F.sum("s").over(everyone).alias("st"),
        F.sum("q").over(everyone).alias("qt"),
        F.max("MONTH").over(everyone).alias("last"),
    ).where(F.col("MONTH") < F.col("last"))
    nr, sr, qr = F.col("nt") - F.col("nl"), F.col("st") - F.col("sl"), F.col("qt") - F.col("ql")
    sse = (F.col("ql") - F.col("sl") ** 2 / F.col("nl")) + (qr - sr ** 2 / nr)
    scored = cum.select(
        F.col("MONTH").cast("int").alias("left_max"),
        F.col("nl").cast("bigint").alias("n_left"),
        nr.cast("bigint").alias("n_right"),
        (F.col("sl") / F.col("nl")).alias("left_mean"),
        (sr / nr).alias("right_mean"),
        sse.alias("sse"),
    )
    return scored.orderBy("sse", "left_max").limit(1)


TREE_STUMP_SQL = PREP_CTES + """, m AS (SELECT DISTINCT MONTH FROM train WHERE MONTH < (SELECT max(MONTH) FROM train)),
sides AS (
  SELECT m.MONTH AS left_max, t.MONTH <= m.MONTH AS is_left, t.MAX_MEAN_DEPTH_1_8 AS y
  FROM m, train t),
stats AS (
  SELECT left_max, is_left, count(*) AS n, avg(y) AS mean, sum(y * y) - sum(y) * sum(y) / count(*) AS sse
  FROM sides GROUP BY left_max, is_left)
SELECT l.left_max, l.n AS n_left, r.n AS n_right, l.mean AS left_mean, r.mean AS right_mean,
  l.sse + r.sse AS sse
FROM stats l JOIN stats r ON l.left_max = r.left_max AND l.is_left AND NOT r.is_left
ORDER BY sse, left_max LIMIT 1"""


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV error of the 72 regression-tree settings; the best is flagged."""
    return _grid_report(spark, data_dir, "tree")


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV error of the 16 random-forest settings; the best is flagged."""
    return _grid_report(spark, data_dir, "forest")


def boosted_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV error of the 8 gradient-boosted settings; the best is flagged."""
    return _grid_report(spark, data_dir, "boosted")


def tree_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit and test a single regression tree."""
    return _model_run(spark, data_dir, "tree")


def forest_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit and test a random forest."""
    return _model_run(spark, data_dir, "forest")


def boosted_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit and test gradient-boosted trees."""
    return _model_run(spark, data_dir, "boosted")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the three refitted tree winners, ranked."""
    rows = []
    for family in ("tree", "forest", "boosted"):
        stage = M.regressor_stage(search(spark, data_dir, family).model)
        imp = [float(v) for v in stage.featureImportances.toArray()]
        order = sorted(range(len(imp)), key=lambda i: (-imp[i], P.FEATURES[i]))
        for k, i in enumerate(order):
            rows.append((family, P.FEATURES[i], imp[i], k + 1))
    schema = StructType(
        [
            StructField("family", StringType()),
            StructField("feature", StringType()),
            StructField("importance", DoubleType()),
            StructField("rank", IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def forest_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the refitted forest winner for every test row."""
    model = search(spark, data_dir, "forest").model
    _, test = _model_input(spark, data_dir)
    return model.transform(test).select(*P.ROW_KEYS, P.TARGET, "prediction")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """CV and test error of all five families on one split and fold set."""
    return _ranked(_family_rows(spark, data_dir, training_rows(spark, data_dir), held_out_rows(spark, data_dir), FEATURES_OF))


def _family_rows(
    spark: SparkSession, data_dir: str, train: DataFrame, test: DataFrame, features: Mapping[str, Sequence[str]]
) -> DataFrame:
    """One row of errors per model family, the baseline included."""
    b = _baseline(train, test)
    rows = [("baseline", "", b["n_train"], b["n_test"], b["cv_rmse"], b["test_rmse"])]
    train, test = fit_input(train, test, features["tree"])
    rows += [_run_row(search_rows(spark, data_dir, f, train, test, features[f])) for f in ("linear", "tree", "forest", "boosted")]
    return spark.createDataFrame(rows, _RUN_SCHEMA)


def _ranked(df: DataFrame) -> DataFrame:
    w = Window.orderBy("cv_rmse", "family")
    # Five rows: the global window is tiny.
    return df.withColumn("rank_cv", F.row_number().over(w).cast("int"))


def _sides(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    return labelled.where("split = 'train'"), labelled.where("split = 'test'")


def section_split_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five families compared with every road section whole on one side of the split, and in one fold."""
    rows = label_split(feature_table(spark, data_dir), keys=P.SECTION_KEYS)
    return _ranked(_family_rows(spark, data_dir, *_sides(rows), FEATURES_OF))


def vif_pruned_linear_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear job on the features that stepwise collinearity pruning of the training rows keeps."""
    pruned = prune_stepwise(spark, training_rows(spark, data_dir), P.FEATURES)
    kept = {name for name, in pruned.where("step IS NULL").select("feature").collect()}
    features = [name for name in P.FEATURES if name in kept]
    row = _run_row(search_rows(spark, data_dir, "linear", *_model_input(spark, data_dir), features))
    run = spark.createDataFrame([row], _RUN_SCHEMA)
    return run.select(
        F.lit("linear_vif_pruned").alias("family"), F.lit(",".join(features)).alias("features"),
        F.lit(len(features)).alias("n_features"), *run.columns[1:],
    )


#: the monthly counts that stand for the linear model's annual truck classes
LINEAR_COUNTS = ("COUNT05", "COUNT06", "COUNT07", "COUNT08", "COUNT10", "COUNT13")


def monthly_feature_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All families on the same surveys with annual truck volumes, and with the month's summed daily counts."""
    annual = complete_rows(normalized_traffic(read_raw(spark, data_dir, "traffic_annual")), P.TRAFFIC_FEATURES)
    train, test = _sides(label_split(monthly_feature_table(spark, data_dir).join(annual, list(P.TRAFFIC_KEYS))))
    daily = dict.fromkeys(FEATURES_OF, P.CLIMATE_FEATURES + tuple(MONTHLY_TRUCK_CLASSES))
    daily["linear"] = tuple(f for f in P.LINEAR_FEATURES if f not in P.TRAFFIC_FEATURES) + LINEAR_COUNTS
    runs = [
        _family_rows(spark, data_dir, train, test, features).select(F.lit(source).alias("traffic_source"), "*")
        for source, features in (("annual", FEATURES_OF), ("daily", daily))
    ]
    return runs[0].union(runs[1])
