"""Identify the language of texts by their nearest centroid.

A text becomes a unit vector of TF-IDF weights over hashed runs of one to three
letters. Each language has several centroids, found by clustering a bounded
sample of its texts; document frequencies come from all training texts. A text
gets the language of the centroid with the largest cosine, and is rejected if
it lies farther out than nearly all of the language's sampled texts of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab.llm.words import slices

DIMENSIONS = 4096
UNKNOWN = "und"
#: texts are short, middling or long by how many different letter runs they have
SIZES = (128, 384)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def gram_counts(text: str) -> np.ndarray:
    """Counts of hashed letter runs in the whole text; other characters only part words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    points = np.where(letters()[points], points, 0)
    points = np.concatenate([[0], points[np.diff(points, prepend=0) + points != 0], [0]]).astype(np.uint32)
    if len(points) < 3:
        return np.zeros(DIMENSIONS, np.int64)
    out, run = np.zeros(DIMENSIONS, np.int64), np.zeros(len(points), np.uint32)
    for size in (1, 2, 3):
        run = (run[: len(points) - size + 1] + points[size - 1 :]) * np.uint32(0x9E3779B1)
        run ^= run >> np.uint32(15)
        inside = points[size // 2 : size // 2 + len(run)] != 0  # no run has a gap between letters
        out += np.bincount(run[inside] % DIMENSIONS, minlength=DIMENSIONS)
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def text_vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(out, texts, strict=True):
        if text:
            row[:] = np.log1p(gram_counts(text)) * idf
    return unit(out)


def cluster(vectors: np.ndarray, k: int, turns: int = 10, share: float = 0.05) -> np.ndarray:
    """Spherical k-means from centres that lie far apart.

    A cluster that holds less than ``share`` of the texts, such as a few mislabelled ones, is dissolved.
    """
    centres = unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.concatenate([centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]])
    for _ in range(turns):
        near = (vectors @ centres.T).argmax(axis=1)
        used = np.unique(near)
        centres = unit(np.stack([vectors[near == c].mean(axis=0) for c in used]))
    sizes = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= min(share * len(vectors), sizes.max())]


def text_sizes(vectors: np.ndarray) -> np.ndarray:
    """0 for short texts, 1 for middling and 2 for long ones."""
    return np.digitize(np.count_nonzero(vectors, axis=1), SIZES)


def unseen_cosines(vectors: np.ndarray, k: int, parts: int = 4) -> np.ndarray:
    """Each text's cosine to the nearest of the centres that all texts but its own part give. A few texts meet their own centres."""
    cosines, part = np.empty(len(vectors)), np.arange(len(vectors)) % parts
    if len(vectors) < 2 * parts:
        return (vectors @ cluster(vectors, k).T).max(axis=1)
    for n in range(parts):
        cosines[part == n] = (vectors[part == n] @ cluster(vectors[part != n], k).T).max(axis=1)
    return cosines


def least_cosines(cosines: np.ndarray, sizes: np.ndarray, quantile: float) -> list[float]:
    """For each size of texts, the cosine that all but a share of ``quantile`` reach.

    Short texts lie farther out. So where a size has no texts, longer ones stand in at
    half their cosine, and shorter ones as they are.
    """
    found = {size: float(np.quantile(cosines[sizes == size], quantile)) for size in np.unique(sizes).tolist()}
    for size in range(len(SIZES) + 1):
        if size not in found:
            found[size] = found[size - 1] if size else found[min(found)] / 2
    return [found[size] for size in range(len(SIZES) + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages and the least cosine that each accepts from texts of each size."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` added.

        Only ``text`` is read. A text that is null or has no letter gets ``und`` and is
        rejected, as is every text if the model knows no language. Columns with the
        names of the added ones are replaced, others pass through.
        """
        model, added = self, ["lang_pred", "score", "rejected"]
        docs = docs.drop(*added)
        row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    texts = part.column("text").to_pylist()
                    vectors = text_vectors(texts, model.idf)
                    cosines, sizes = vectors @ model.centroids.T, text_sizes(vectors)
                    found = [any(map(str.isalpha, text or "")) and bool(model.languages) for text in texts]
                    near = cosines.argmax(axis=1) if model.languages else np.zeros(len(texts), int)
                    score = [float(np.clip(cosines[n, near[n]], 0, 1)) if ok else 0.0 for n, ok in enumerate(found)]
                    yield pa.record_batch(
                        [
                            part.column("row"),
                            pa.array([model.languages[near[n]] if ok else UNKNOWN for n, ok in enumerate(found)], pa.string()),
                            pa.array(score, pa.float64()),
                            pa.array([not ok or score[n] < model.least[near[n], sizes[n]] for n, ok in enumerate(found)], pa.bool_()),
                        ],
                        names=["row", *added],
                    )

        joined = docs.select(row, F.col("text").cast("string").alias("text"))
        schema = joined.select("row").schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
        return joined.mapInArrow(predict, schema).select(*[F.col(f"row.`{c}`") for c in docs.columns], *added)


def train_language_model(
    docs: DataFrame, sample: int = 500, centroids: int = 4, quantile: float = 0.02, slack: float = 0.7
) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows that lack either are left out.

    About ``sample`` different texts of each language, picked by hash, are clustered into
    ``centroids``; copies of a text count once. A text is accepted down to ``slack`` times the cosine that all but a share
    of ``quantile`` of the language's sampled texts of its size reach, each measured without its own part of the sample.
    """
    docs = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        (F.col("lang") != UNKNOWN) & F.col("text").rlike(r"\p{L}")
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, count = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                seen += gram_counts(text.as_py()) > 0
                count += 1
        yield pa.record_batch([np.arange(-1, DIMENSIONS), np.append(count, seen)], names=["dimension", "n"])

    rows = docs.select("text").mapInArrow(frequencies, "dimension long, n long").groupBy("dimension").agg(F.sum("n")).collect()
    seen = np.zeros(DIMENSIONS + 1)
    for dimension, n in rows:
        seen[dimension + 1] = n
    idf = np.log((1 + seen[0]) / (1 + seen[1:])).astype(np.float32) + 1

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        vectors = text_vectors(sorted(texts["text"]), idf)
        centres = cluster(vectors, centroids)
        least = least_cosines(unseen_cosines(vectors, centroids), text_sizes(vectors), quantile)
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centre": [c.astype("<f4").tobytes() for c in centres], "least": [least] * len(centres)})

    sizes = docs.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2**40)) / 2**40
    picked = docs.join(F.broadcast(sizes), "lang").where(place * F.col("n") < sample).dropDuplicates()
    found = picked.groupBy("lang").applyInPandas(fit, "lang string, centre binary, least array<double>").collect()
    found.sort(key=lambda r: (r.lang, r.centre))
    return LanguageModel(
        [r.lang for r in found],
        np.array([np.frombuffer(r.centre, "<f4") for r in found], np.float32).reshape(-1, DIMENSIONS),
        np.array([r.least for r in found], float).reshape(-1, len(SIZES) + 1) * slack,
        idf,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from three quarters of the documents, picked by a checksum of the id, and identify all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    found = model.identify(docs.select("doc_id", "text"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
