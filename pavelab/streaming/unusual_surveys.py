"""Flag arriving surveys whose rut depth is far from what the model expects.

The forest and the limits of what is usual are saved before the stream starts and stay as they are. Each
micro-batch writes its surveys, and the unusual ones again to a table of their own, into
folders named after the batch. A batch that is replayed after a stop writes the same folders again, so no
survey is lost or repeated.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.operators.integrate import enrich_complete, region_surveys
from pavelab.operators.profile import box_fences
from pavelab.plans.models import saved_model_path
from pavelab.plans.profile import held_out_rows
from pavelab.sources import load_raw_tables
from pavelab.sources.storage import newest_version, save_table, stored_path
from pavelab.sources.tables import table_path
from pavelab.streaming.daily_rollup import file_stream

SCHEMA = (
    "STATE_CODE int, SHRP_ID string, CONSTRUCTION_NO int, YEAR int, MONTH int, "
    f"{P.TARGET} double, prediction double, excess double, unusual boolean"
)


def with_excess(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Keys, depth, prediction and ``excess``, by which the depth is above the prediction."""
    return model.transform(rows).select(*P.ROW_KEYS, P.TARGET, "prediction", (F.col(P.TARGET) - F.col("prediction")).alias("excess"))


def excess_limits(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row with the lowest and highest usual excess, as box plots draw their fences; none without ``rows``."""
    return box_fences(with_excess(model, rows), ["excess"]).select("lo_fence", "hi_fence")


def run_unusual_surveys(
    spark: SparkSession, surveys_path: str, lookups_dir: str, model: PipelineModel, limits: DataFrame,
    output: str, checkpoint: str, states=P.STUDY_STATES, bytes_per_batch: int | None = None,
) -> DataFrame:
    """Score every survey file available now; return all surveys scored so far.

    Tables ``surveys`` and ``unusual`` go under ``output``. Without limits no survey is unusual.
    """
    low, high = limits.first() or (None, None)
    raw = load_raw_tables(spark, lookups_dir)
    surveys = region_surveys(file_stream(spark, "rutting", surveys_path, bytes_per_batch), states)
    scored = with_excess(model, enrich_complete(surveys, raw.climate, raw.grid_section, raw.traffic_annual))
    outside = (F.col("excess") < F.lit(low)) | (F.col("excess") > F.lit(high))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/surveys/batch={batch_id}")
        written = spark.read.schema(SCHEMA).parquet(f"{output}/surveys/batch={batch_id}")
        written.where("unusual").write.mode("overwrite").parquet(f"{output}/unusual/batch={batch_id}")

    query = (
        scored.withColumn("unusual", F.coalesce(outside, F.lit(False)))
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SCHEMA).parquet(f"{output}/surveys/batch=*")


def flag_unusual_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """All surveys of ``rutting``, read as a stream, with their predicted depth and whether they are unusual.

    A forest that was fitted on other rows starts a stream of its own.
    """
    path = saved_model_path(spark, data_dir, "forest")
    model = PipelineModel.load(path)
    name = f"unusual_surveys/{path.split('/')[-2]}"
    saved = newest_version(spark, data_dir, f"{name}/limits")
    limits = spark.read.parquet(saved) if saved else save_table(excess_limits(model, held_out_rows(spark, data_dir)), data_dir, f"{name}/limits")
    root = stored_path(spark, data_dir, name)
    return run_unusual_surveys(spark, table_path(data_dir, "rutting"), data_dir, model, limits, f"{root}/tables", f"{root}/checkpoint")
