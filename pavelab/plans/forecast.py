"""Forecast a section's next surveyed rut depth from its last one and what it went through since."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.operators import models as M
from pavelab.operators.sampling import label_split
from pavelab.plans.exposure import PAVEMENT_KEYS, read_interval_exposure
from pavelab.plans.models import search_rows
from pavelab.sources.storage import materialize, save_table, stored_path

FEATURES = ("from_depth", "days", "rain_a_month", "freeze_thaw_a_month", "trucks_a_day")
KEYS = (*PAVEMENT_KEYS, "from_date", "to_date")
#: of all intervals, those that end first train
TRAIN_SHARE = 0.8


def forecast_rows(intervals: DataFrame) -> DataFrame:
    """Intervals with known weather and trucks as rates, and a ``fold`` for each pavement."""
    known = intervals.where((F.col("months_known") > 0) & (F.col("days_known") > 0))
    return label_split(known, PAVEMENT_KEYS).select(
        *KEYS, "from_depth", F.date_diff("to_date", "from_date").cast("double").alias("days"),
        (F.col("precipitation") / F.col("months_known")).alias("rain_a_month"), (F.col("freeze_thaw") / F.col("months_known")).alias("freeze_thaw_a_month"),
        (F.col("trucks") / F.col("days_known")).alias("trucks_a_day"), "to_depth", "fold",
    )


def split_by_time(rows: DataFrame, share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """Rows up to the earliest ``to_date`` that ``share`` of them do not pass, and all later ones."""
    # one row for each day from here on
    days = rows.groupBy("to_date").agg(F.count("*").alias("n"))
    so_far = days.select("to_date", F.sum("n").over(Window.orderBy("to_date")).alias("upto"), F.sum("n").over(Window.partitionBy()).alias("n"))
    last = so_far.where(F.col("upto") >= share * F.col("n")).agg(F.min("to_date")).first()[0]
    return rows.where(F.col("to_date") <= F.lit(last)), rows.where(F.col("to_date") > F.lit(last))


def fit_line(train: DataFrame) -> PipelineModel:
    """Least squares without a penalty on all features that differ between training rows."""
    low_high = train.agg(*[F.struct(F.min(f), F.max(f)).alias(f) for f in FEATURES]).first()
    return M.fit_single(train, "linear", [f for f in FEATURES if low_high[f][0] != low_high[f][1]], "to_depth", {"reg_param": 0.0, "elastic_net_param": 0.0})


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """``method`` and its root mean squared error, beside that of expecting no change."""
    methods = {"linear": "linear_forecast", "forest": "forest_forecast", "no_change": "from_depth"}
    errors = forecasts.agg(*[F.sqrt(F.avg((F.col(c) - F.col("to_depth")) ** 2)).alias(m) for m, c in methods.items()])
    return errors.unpivot([], list(methods), "method", "test_rmse")


def forecast_later_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of a line and a forest for all surveys later than those that both learned from.

    Saves both models, and the errors as table ``forecast_errors``. The forest's setting is the best of the study's grid
    over folds of whole pavements in the training rows. If the first dates hold all rows, there is nothing to test.
    """
    rows = materialize(forecast_rows(read_interval_exposure(spark, data_dir)))
    train, test = split_by_time(rows)
    if test.isEmpty():
        empty = F.lit(0.0)
        return test.select(*KEYS, "from_depth", "to_depth", empty.alias("linear_forecast"), empty.alias("forest_forecast"))
    train = M.stable_order(train, M.fit_partitions(train.count()))
    line = fit_line(train)
    line.write().overwrite().save(stored_path(spark, data_dir, "forecast_models/linear"))
    # searches know the target by the study's name for depths, and save their winner
    named = [df.withColumnRenamed("to_depth", P.TARGET) for df in (train, test)]
    forest = search_rows(spark, data_dir, "forest", *named, FEATURES).model

    def forecast(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
        return model.transform(df).select(*df.columns, F.col("prediction").alias(name))

    found = forecast(forest, forecast(line, test, "linear_forecast"), "forest_forecast")
    found = save_table(found.select(*KEYS, "from_depth", "to_depth", "linear_forecast", "forest_forecast"), data_dir, "survey_forecasts")
    save_table(forecast_errors(found), data_dir, "forecast_errors")
    return found
