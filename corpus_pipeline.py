"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the table that the one before it wrote. ``run`` applies them all
to the ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab.llm.language import train_language_model
from pavelab.llm.lines import remove_repeated_lines
from pavelab.llm.packing import packed_pieces
from pavelab.llm.passages import remove_repeated_passages
from pavelab.llm.simhash import drop_near_duplicates
from pavelab.sources.storage import save_table


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that resemble no language of the labelled documents; fill in missing languages."""
    found = train_language_model(docs).identify(docs).where(~F.col("rejected"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def remove_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier line."""
    return with_length(remove_repeated_lines(docs)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds."""
    return with_length(remove_repeated_passages(docs, window=13)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return packed_pieces(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("passage deduplication", remove_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), data_dir, f"corpus/{name.replace(' ', '_')}")
    return docs
