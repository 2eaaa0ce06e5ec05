"""Use the tuned forest: predict unsurveyed months, and show what each feature does, overall and in each survey."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.operators.attribution import Forest, attribute
from pavelab.operators.integrate import complete_rows, normalized_bridge, normalized_traffic
from pavelab.operators.profile import rank_index, unpivot, values_at_ranks
from pavelab.plans.models import saved_model, saved_model_path
from pavelab.plans.prepare import feature_table
from pavelab.plans.profile import training_rows
from pavelab.sources import RawTables, load_raw_tables


def known_section_months(raw: RawTables) -> DataFrame:
    """Distinct complete features of every pavement and month that weather and traffic cover, surveyed or not."""
    sides = [
        complete_rows(raw.climate[t].select(*P.CLIMATE_KEYS, *measures), measures).distinct() for t, measures in P.CLIMATE_TABLES.items()
    ]
    # all five share one key, and so one exchange each
    climate = reduce(lambda a, b: a.join(b, list(P.CLIMATE_KEYS)), sides)
    traffic = complete_rows(normalized_traffic(raw.traffic_annual), P.TRAFFIC_FEATURES).distinct()
    cells = normalized_bridge(raw.grid_section).select("MERRA_ID", *P.SECTION_KEYS).distinct()
    rows = traffic.join(cells, list(P.SECTION_KEYS)).join(climate, ["MERRA_ID", "YEAR"])
    return rows.select(*P.ROW_KEYS, *P.FEATURES).distinct()


def predict_months(model: PipelineModel, months: DataFrame, surveyed: DataFrame) -> DataFrame:
    """One row per key of ``months``: its number of distinct features, whether ``surveyed`` holds it, and the mean prediction."""
    keys = list(P.ROW_KEYS)
    predicted = model.transform(months).groupBy(*keys).agg(F.count("*").alias("n_variants"), F.avg("prediction").alias("prediction"))
    marked = predicted.join(surveyed.select(*keys).distinct().withColumn("seen", F.lit(True)), keys, "left")
    return marked.select(*keys, "n_variants", F.col("seen").isNotNull().alias("surveyed"), "prediction")


def predict_section_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rut depth for every road section and month with known weather and traffic, by the forest as it was saved."""
    model = saved_model(spark, data_dir, "forest")
    return predict_months(model, known_section_months(load_raw_tables(spark, data_dir)), feature_table(spark, data_dir))


def tenths(rows: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """``feature`` and ``value``: for k from 1 to 9 the smallest value with k tenths of the rows at or below it, each once."""
    index, sizes = rank_index(unpivot(rows, features))
    probes = F.explode(F.array(*map(F.lit, range(1, 10))))
    ranks = sizes.select("feature", "n", probes.alias("probe")).select("feature", "probe", F.ceil(F.col("n") * F.col("probe") / 10).alias("k"))
    return values_at_ranks(index, ranks).select("feature", "value").distinct()


def effect_curves(model: PipelineModel, rows: DataFrame, features: tuple[str, ...] = P.FEATURES) -> DataFrame:
    """``feature``, ``value`` and ``mean_prediction`` over all ``rows`` with that feature set to that value.

    The values, at most nine for each feature, travel with the plan. Each row meets them inside its task, and
    predictions are added up there before anything is exchanged.
    """
    grid = sorted((features.index(f), v) for f, v in tenths(rows, features).collect())
    if not grid:
        return rows.sparkSession.createDataFrame([], "feature string, value double, mean_prediction double")
    points = F.explode(F.array(*[F.struct(F.lit(n).alias("changed"), F.lit(float(v)).alias("value")) for n, v in grid])).alias("point")
    crossed = rows.select(*[F.col(c).cast("double").alias(c) for c in features], points)
    changed = crossed.select("point", *[
        F.when(F.col("point.changed") == n, F.col("point.value")).otherwise(F.col(c)).alias(c) for n, c in enumerate(features)
    ])
    means = model.transform(changed).groupBy("point").agg(F.avg("prediction").alias("mean_prediction"))
    names = F.array(*map(F.lit, features))
    return means.select(F.get(names, F.col("point.changed")).alias("feature"), F.col("point.value").alias("value"), "mean_prediction")


def feature_effect_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the forest's predicted rut depth moves as each weather or traffic feature rises, all else unchanged."""
    return effect_curves(saved_model(spark, data_dir, "forest"), training_rows(spark, data_dir))


def attribution(spark: SparkSession, model_path: str, rows: DataFrame, train: DataFrame) -> DataFrame:
    """For each of ``rows``: the mean prediction over ``train``, and what the row's own weather and traffic add to it."""
    model = PipelineModel.load(model_path)

    def predicted(df: DataFrame) -> DataFrame:
        doubles = df.select(*P.ROW_KEYS, *[F.col(f).cast("double").alias(f) for f in P.FEATURES])
        return model.transform(doubles).drop("features")

    parts = attribute(Forest.load(spark, model_path), predicted(rows), predicted(train), P.CLIMATE_FEATURES, P.TRAFFIC_FEATURES)
    return parts.select(*P.ROW_KEYS, "prediction", "base", F.col("first").alias("weather"), F.col("second").alias("traffic"))


def weather_traffic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each survey's predicted rut depth comes from its weather, and how much from its trucks."""
    path = saved_model_path(spark, data_dir, "forest")
    return attribution(spark, path, feature_table(spark, data_dir), training_rows(spark, data_dir))
