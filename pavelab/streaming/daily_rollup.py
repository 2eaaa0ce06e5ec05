"""Keep section-month daily-count sums current while count files arrive.

A Structured Streaming aggregation with no watermark: a row arriving late
for an old month still updates that month, and nothing is dropped. Each
micro-batch emits the new sums of the months it touched (update mode); the
sink stores them under the batch id, overwriting that batch's folder, so a
batch replayed after a failure writes the same files again. The current
value of a month is the one from its latest batch; periodic snapshots of the
current sums keep reads to the newest snapshot plus the batches after it.
Progress and the running sums live in the query checkpoint, so a restart
neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab import presets as P
from pavelab.functions import normalize_id, row_total
from pavelab.sources.storage import stored_path
from pavelab.sources.tables import RAW_SCHEMAS, table_path

KEYS = ("STATE_CODE", "SHRP_ID", "YEAR", "MONTH")
# The checkpointed state belongs to this query shape; a new shape needs a
# new folder, so the version is part of the folder name.
STATE_VERSION = "v2"


def file_stream(spark: SparkSession, table: str, path: str, bytes_per_batch: int | None = None) -> DataFrame:
    """The Parquet files at ``path``, a file or a folder, as a stream of rows of ``table``.

    A batch takes all files that are there, or about ``bytes_per_batch`` of them.
    """
    # a stream takes a plain path for a folder; a pattern that only this path matches can be either
    folder, _, name = path.rstrip("/").rpartition("/")
    path = f"{folder}/[{name[0]}]{name[1:]}"
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def running_sums(stream: DataFrame) -> DataFrame:
    """Streaming sums per section and month (state grows with the months)."""
    typed = stream.withColumn("SHRP_ID", normalize_id("SHRP_ID"))
    return typed.groupBy(*KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in P.DAILY_COUNTS])


def _latest_snapshot(spark: SparkSession, output: str) -> tuple[DataFrame | None, int]:
    try:
        snaps = spark.read.parquet(f"{output}/snapshots")
    except AnalysisException:
        return None, -1
    upto = snaps.agg(F.max("upto")).first()[0]
    return snaps.where(F.col("upto") == upto).drop("upto"), int(upto)


def current_sums(spark: SparkSession, output: str, upto_batch: int | None = None) -> DataFrame:
    """Latest emitted sums of every section-month, with the total volume.

    Reads the newest snapshot and only the update batches after it.
    """
    updates = spark.read.parquet(f"{output}/updates")
    if upto_batch is not None:
        updates = updates.where(F.col("batch") <= upto_batch)
    snapshot, upto = _latest_snapshot(spark, output)
    if snapshot is not None and (upto_batch is None or upto <= upto_batch):
        rows = snapshot.withColumn("batch", F.lit(upto)).unionByName(updates.where(F.col("batch") > upto))
    else:
        rows = updates
    latest = rows.groupBy(*KEYS).agg(
        F.max_by(F.struct(*P.DAILY_COUNTS), F.col("batch")).alias("v")
    )
    return latest.select(*KEYS, *[F.col(f"v.{c}").alias(c) for c in P.DAILY_COUNTS]).withColumn(
        "TOTAL_VOLUME", row_total(P.DAILY_COUNTS)
    )


def run_daily_rollup(
    spark: SparkSession,
    path: str,
    output: str,
    checkpoint: str,
    bytes_per_batch: int | None = None,
    snapshot_every: int = 20,
) -> DataFrame:
    """Process every file available now, then return the current sums.

    Every ``snapshot_every`` batches the current sums are written as a
    snapshot, so reads never scan more than that many update batches.
    """
    updates_path = f"{output}/updates"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_path}/batch={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            snap = current_sums(spark, output, upto_batch=batch_id).drop("TOTAL_VOLUME")
            snap.write.mode("overwrite").parquet(f"{output}/snapshots/upto={batch_id}")

    query = (
        running_sums(file_stream(spark, "traffic_daily", path, bytes_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_sums(spark, output)


def stream_daily_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section-month sums of ``traffic_daily`` maintained by a stream."""
    root = stored_path(spark, data_dir, f"daily_rollup_stream_{STATE_VERSION}")
    return run_daily_rollup(
        spark, table_path(data_dir, "traffic_daily"), f"{root}/table", f"{root}/checkpoint"
    )
