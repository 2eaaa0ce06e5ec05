"""Where jobs keep the tables they write.

Tables go under the session's shared checkpoint folder
(``spark.checkpoint.dir``), or under the SQL warehouse folder when no
checkpoint folder is configured, in a sub-folder named after the input
folder so runs over different inputs never mix. Writing a table and reading
it back also cuts the lineage of long plans.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _base_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def storage_root(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the tables derived from the inputs in ``data_dir``."""
    clean = data_dir.rstrip("/")
    tag = clean.rsplit("/", 1)[-1] or "data"
    digest = hashlib.md5(clean.encode()).hexdigest()[:10]
    return f"{_base_dir(spark)}/pavelab/{tag}-{digest}"


def stored_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{storage_root(spark, data_dir)}/{name}"


def write_stored(
    df: DataFrame, spark: SparkSession, data_dir: str, name: str, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as the newest version of table ``name`` and return its folder.

    Each version has a folder of its own, so whoever reads an earlier one is not
    disturbed, and a write that stops halfway leaves the earlier one in force.
    """
    path = f"{stored_path(spark, data_dir, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def newest_version(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Folder of the last version of ``name`` that was written to its end."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{stored_path(spark, data_dir, name)}/*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((file.getPath().getParent().toString() for file in files or []), default=None)


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = newest_version(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"table {name} was not built yet")
    return spark.read.parquet(path)


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the names, sizes and times of all files at ``paths``; it changes when they do."""
    found = []
    for path in paths:
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.md5(repr(sorted(found)).encode()).hexdigest()


def save_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write ``df`` as the newest version of ``name`` and read it back."""
    return df.sparkSession.read.parquet(write_stored(df, df.sparkSession, data_dir, name))


def scratch_path(spark: SparkSession) -> str:
    """A new folder in shared storage for what a job keeps for itself."""
    return f"{_base_dir(spark)}/pavelab/_materialized/{uuid.uuid4().hex}"


def materialize(df: DataFrame, packed: bool = False) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Uses a reliable checkpoint in the session's checkpoint folder; without
    one, or if ``packed``, writes a Parquet table there or under the warehouse folder and reads it back.
    A checkpoint keeps the partitioning, a packed table takes far less disk.
    Either way the data sits in shared storage, so losing an executor does
    not lose it.
    """
    spark = df.sparkSession
    if not packed and (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.parquet(path)
