"""Turn surveys arriving as a stream into feature-table rows.

Surveys are joined to the static bridge, climate and traffic tables with the
same complete-row plan as the batch job (stream-static inner joins), and
appended to a Parquet table through the file sink, whose commit log makes
each micro-batch land exactly once. A survey that yields no row is not
retried later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pavelab import presets as P
from pavelab.operators.integrate import enrich_complete, region_surveys
from pavelab.sources import load_raw_tables
from pavelab.sources.storage import stored_path
from pavelab.sources.tables import table_path
from pavelab.streaming.daily_rollup import file_stream

# The checkpoint belongs to this query shape; the version names its folder.
STATE_VERSION = "v2"


def run_survey_enrichment(
    spark: SparkSession,
    surveys_path: str,
    lookups_dir: str,
    output: str,
    checkpoint: str,
    states=P.STUDY_STATES,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Process every survey file available now; return the appended table."""
    raw = load_raw_tables(spark, lookups_dir)
    surveys = region_surveys(file_stream(spark, "rutting", surveys_path, bytes_per_batch), states)
    rows = enrich_complete(surveys, raw.climate, raw.grid_section, raw.traffic_annual)
    query = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


def stream_survey_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of ``rutting`` built by a stream against static lookups."""
    root = stored_path(spark, data_dir, f"survey_stream_{STATE_VERSION}")
    return run_survey_enrichment(
        spark, table_path(data_dir, "rutting"), data_dir, f"{root}/table", f"{root}/checkpoint"
    )
