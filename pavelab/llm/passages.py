"""Remove passages that an earlier document already holds.

Documents are parsed as copies from a reference: the text of all documents with a
smaller id, indexed by every run of ``window`` words. The index is split into
blocks by hash; each task builds one block and looks up every window of every
document that falls into it, those across the ends of factors included. A
document's factors are then its longest runs of windows that continue the same
copy, and every factor of ``window`` words or more is a repeated span.

Tasks exchange packed arrays instead of a row per window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pavelab.llm.words import hash_words, mix, slices, split_words, text_numbers

LAST_ID = 2**63 - 1
WORD_AND_SPACE = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")
WINDOWS = "block int, doc_ids binary, text_hashes binary, texts binary, places binary, windows binary"
COPIES = "part int, doc_ids binary, text_hashes binary, counts binary, places binary, sources binary, shifts binary"
#: bytes of a window's hash that are kept beside its block
HASH_BYTES = 7


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by doubling."""
    done, out, power, run = 0, None, 1, words
    count = len(words) - size + 1
    while done < size:
        if size & power:
            out = run[done : done + count] if out is None else mix(out, run[done : done + count])
            done += power
        run = mix(run[: len(run) - power], run[power:])
        power *= 2
    return out


def planes(numbers: np.ndarray, kind: str) -> bytes:
    """Bytes of equal weight side by side, which compress well for small numbers."""
    return np.ascontiguousarray(numbers.astype(kind).view(np.uint8).reshape(len(numbers), -1).T).tobytes()


def unplanes(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def copied_places(docs: DataFrame, window: int, blocks: int) -> DataFrame:
    """Places of windows that an earlier document holds, and those documents, packed for each part of the documents.

    ``shifts`` tells how far its place lies from this one. A document's part is
    ``(text_hash ^ doc_id) mod blocks``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8_000_000):
                words, offsets = split_words(part.column("text"))
                if len(words) < window:
                    continue
                text = text_numbers(offsets)
                inside = np.flatnonzero(text[: len(text) - window + 1] == text[window - 1 :])
                hashes = window_hashes(hash_words(words), window)[inside]
                hashes, block = np.divmod(hashes, np.uint64(blocks))
                order = np.argsort(block, kind="stable")
                ends = np.searchsorted(block[order], np.arange(blocks + 1))
                ids, text_hashes = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_hash"))
                for n in np.flatnonzero(np.diff(ends)).tolist():
                    own = inside[order[ends[n] : ends[n + 1]]]
                    used, counts = np.unique(text[own], return_counts=True)
                    place = own - np.repeat(offsets[used], counts)
                    row = (n, planes(ids[used], "<i8"), text_hashes[used].tobytes(), planes(counts, "<u4"),
                           planes(np.diff(place, prepend=0), "<i4"),
                           planes(hashes[order[ends[n] : ends[n + 1]]], "<u8")[: HASH_BYTES * len(own)])
                    yield pa.record_batch([[x] for x in row], schema=schema)

    schema = pa.schema([("block", pa.int32())] + [
        (c, pa.binary()) for c in ("doc_ids", "text_hashes", "texts", "places", "windows")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        hashes = np.concatenate([unplanes(r["windows"] + bytes(len(r["windows"]) // HASH_BYTES), "<u8") for r in rows])
        place = np.concatenate([np.cumsum(unplanes(r["places"], "<i4"), dtype=np.int64) for r in rows])
        counts = np.concatenate([unplanes(r["texts"], "<u4") for r in rows])
        ids = np.concatenate([unplanes(r["doc_ids"], "<i8") for r in rows])
        text_hashes = np.concatenate([np.frombuffer(r["text_hashes"], np.int64) for r in rows])
        del rows
        text = np.repeat(np.arange(len(counts)), counts)
        # the first window of each kind is the one in the smallest document, there the foremost
        rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
        order = np.lexsort((place, rank[text], hashes))
        first = order[np.maximum.accumulate(np.where(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0, np.arange(len(order)), 0))]
        copied = ids[text[order]] > ids[text[first]]
        order, first = order[copied], first[copied]
        part = (text_hashes ^ ids) % blocks
        back = np.lexsort((order, part[text[order]]))
        order, first = order[back], first[back]
        ends = np.searchsorted(part[text[order]], np.arange(blocks + 1))
        for n in np.flatnonzero(np.diff(ends)).tolist():
            own, source = order[ends[n] : ends[n + 1]], first[ends[n] : ends[n + 1]]
            used, counts = np.unique(text[own], return_counts=True)
            row = (n, planes(ids[used], "<i8"), text_hashes[used].tobytes(), planes(counts, "<u4"), planes(place[own], "<i4"),
                   planes(ids[text[source]], "<i8"), planes(place[source] - place[own], "<i4"))
            yield pa.record_batch([[x] for x in row], schema=copies)

    copies = pa.schema([("part", pa.int32())] + [
        (c, pa.binary()) for c in ("doc_ids", "text_hashes", "counts", "places", "sources", "shifts")])
    return docs.mapInArrow(cut, WINDOWS).repartition(blocks, "block").drop("block").mapInArrow(find, COPIES)


def copies_by_document(rows: list[dict]) -> dict[tuple[int, int], np.ndarray]:
    """For each document key, its copied places with source and shift, one column each."""
    if not rows:
        return {}
    kinds = (("doc_ids", "<i8"), ("counts", "<u4"), ("places", "<i4"), ("sources", "<i8"), ("shifts", "<i4"))
    ids, counts, place, source, shift = (np.concatenate([unplanes(r[c], kind) for r in rows]) for c, kind in kinds)
    text_hashes = np.concatenate([np.frombuffer(r["text_hashes"], np.int64) for r in rows])
    order = np.lexsort((place, np.repeat(text_hashes, counts), np.repeat(ids, counts)))
    found = np.array([place[order], source[order], shift[order]], np.int64)
    keys = np.array([np.repeat(ids, counts)[order], np.repeat(text_hashes, counts)[order]])
    starts = np.flatnonzero(np.append(True, (np.diff(keys) != 0).any(axis=0)))
    return dict(zip(zip(*keys[:, starts].tolist()), np.split(found, starts[1:], axis=1), strict=True))


def factors(copies: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Spans ``(start, words, source id)`` of one document: runs of windows that continue the same copy."""
    place, source, shift = copies[:, np.diff(copies[0], prepend=-1) != 0]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 1) | (np.diff(source) != 0) | (np.diff(shift) != 0)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(place)) - 1
    return list(zip(place[starts].tolist(), (place[ends] - place[starts] + window).tolist(), source[starts].tolist(), strict=True))


def remove_repeated_passages(docs: DataFrame, window: int = 13, separator: str | None = None) -> DataFrame:
    """``docs`` with ``text`` cut, and ``n_words``, ``n_removed`` and ``repeated_spans`` added.

    A word goes if it lies in a run of ``window`` words that also occurs in a
    document with a smaller ``doc_id``; what is removed elsewhere does not matter.
    Kept words keep the white space before them, or are joined by ``separator``
    if one is given. Texts without repeats stay as they are then. A null text
    has no words and stays null, or becomes empty with a ``separator``. A null id counts
    as the largest. Rows that share an id are compared with other ids only.
    Other columns pass through, save those with the names of the added ones.
    """
    added = ["n_words", "n_removed", "repeated_spans"]
    docs = docs.drop(*added)
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("string"),
    )
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = copied_places(keyed, window, blocks)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    texts = docs.select(
        row, F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), F.xxhash64("text").alias("text_hash"),
    ).withColumn("part", F.pmod(F.col("text_hash").bitwiseXOR(F.col("id")), F.lit(blocks)).cast("int"))

    def cut(docs: pa.Table, copies: pa.Table) -> pa.Table:
        known, out = copies_by_document(copies.to_pylist()), []
        for batch in docs.combine_chunks().to_batches():
            for part in slices(batch, "text"):
                texts, counts, removed, spans = [], [], [], []
                keys = zip(*(part.column(c).to_pylist() for c in ("id", "text_hash")), strict=True)
                for text, key in zip(part.column("text").cast(pa.binary()).to_pylist(), keys, strict=True):
                    words = (text or b"").split()
                    own = factors(known[key], window) if key in known else []
                    keep = np.ones(len(words), bool)
                    for start, size, _ in own:
                        keep[start : start + size] = False
                    if separator is not None:
                        if own:
                            words = [words[n] for n in np.flatnonzero(keep).tolist()]
                        texts.append(separator.encode().join(words))
                    elif own:
                        pieces = WORD_AND_SPACE.findall(text)
                        texts.append(b"".join(pieces[n] for n in np.flatnonzero(keep).tolist()).lstrip())
                    else:
                        texts.append(text)
                    counts.append(len(keep))
                    removed.append(len(keep) - int(keep.sum()))
                    spans.append([{"start": s, "words": n, "source_id": i} for s, n, i in own])
                out.append(pa.record_batch(
                    [part.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(spans, span_type)],
                    names=["row", "kept", *added],
                ))
        empty = pa.schema([docs.schema.field("row"), ("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("repeated_spans", span_type)])
        return pa.Table.from_batches(out) if out else empty.empty_table()

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64()), ("source_id", pa.int64())]))
    results = StructType.fromDDL("""kept string, n_words long, n_removed long,
        repeated_spans array<struct<start: long, words: long, source_id: long>>""")
    schema = StructType([texts.schema["row"], *results.fields])
    out = texts.groupBy("part").cogroup(copies.groupBy("part")).applyInArrow(cut, schema)
    kept = [F.col("kept").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return out.select(*kept, *added)


def corpus_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of 13 words that an earlier document holds; return word counts and a digest of the kept words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, window=13, separator=" ").select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
