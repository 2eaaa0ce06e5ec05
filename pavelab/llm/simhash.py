"""Near-duplicate documents by 64-bit fingerprints a few bits apart.

Fingerprints within ``max_bits`` agree in at least one of ``max_bits + 1`` blocks of
bits. For each block, tasks hold the distinct fingerprints that share a value of
it, rotated so that the block comes first, as a binary trie: a sorted array in
which a node is a range. The trie is joined with itself: pairs of nodes go down
together, add up the bits in which they differ, and are dropped once there are
too many. Each task reports its links as trees, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pavelab.llm.components import connected_components
from pavelab.llm.words import slices, split_words
from pavelab.sources.storage import materialize

ONE = np.uint64(1)


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """SimHash of each text over its word shingles, repeats included; zero without words.

    ASCII capitals are lowered. A bit is set if over half of the shingles' XXH64
    values (seed 42) have it. A text with fewer words than a shingle is one shingle.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    # all words with one space between; word n takes bytes begin[n] to end[n]
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    end = np.cumsum(sizes + 1) - 1
    begin = end - sizes
    joined = b" ".join(words.cast(pa.binary()).to_pylist())
    out = np.zeros(len(texts), np.uint64)
    for n, (first, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if first == stop:
            continue
        last = max(first + 1, stop - shingle_words + 1)
        ends = end[first + shingle_words - 1 : stop] if stop - first > shingle_words else end[stop - 1 : stop]
        hashes = np.array(
            [xxh64_intdigest(joined[a:b], 42) for a, b in zip(begin[first:last].tolist(), ends.tolist(), strict=True)],
            np.uint64,
        )
        ones = sum(
            np.unpackbits(hashes[k : k + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            for k in range(0, len(hashes), 65_536)
        )
        out[n] = np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0]
    return out


def trie_join(keys: np.ndarray, shared: int, max_bits: int, most: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of ``keys`` that agree in their first ``shared`` bits and differ in at most ``max_bits``.

    ``keys`` are distinct, sorted and unsigned. About ``most`` pairs of nodes are held at once.
    """
    edges = np.flatnonzero(np.diff(keys >> np.uint64(64 - shared), prepend=keys[:1] >> np.uint64(64 - shared))) if len(keys) else []
    low = np.concatenate([[0], edges]).astype(np.int64)
    high = np.append(low[1:], len(keys))
    wide = high - low > 1
    zero = np.zeros(wide.sum(), np.int64)
    stack = [(shared, low[wide], high[wide], low[wide], high[wide], zero)]
    while stack:
        depth, a, a_end, b, b_end, bits = stack.pop()
        if len(a) > most:
            half = len(a) // 2
            stack += [(depth, *(x[k] for x in (a, a_end, b, b_end, bits))) for k in (slice(half), slice(half, None))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            near = np.bitwise_count(keys[a[single]] ^ keys[b[single]]) <= max_bits
            yield a[single][near], b[single][near]
            a, a_end, b, b_end, bits = (x[~single] for x in (a, a_end, b, b_end, bits))
        if not len(a):
            continue
        bit = np.uint64(63 - depth)

        def middle(low: np.ndarray, bit: np.uint64 = bit) -> np.ndarray:
            return np.searchsorted(keys, (keys[low] >> bit | ONE) << bit)

        same = a == b
        a_mid, b_mid = np.minimum(middle(a), a_end), np.minimum(middle(b), b_end)
        parts = []
        for left, right, differ in ((0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)):
            x, x_end = (a_mid, a_end) if left else (a, a_mid)
            y, y_end = (b_mid, b_end) if right else (b, b_mid)
            go = (x < x_end) & (y < y_end) & (bits + differ <= max_bits)
            if (left, right) == (1, 0):
                go &= ~same
            if not differ:
                go &= ~(same & (x_end - x == 1))
            parts.append((x[go], x_end[go], y[go], y_end[go], bits[go] + differ))
        stack.append((depth + 1, *map(np.concatenate, zip(*parts, strict=True))))


def join_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the trees of ``root`` along links; each tree's root is its smallest position."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join every two of the distinct ``fingerprint`` values within ``max_bits``, directly or by way."""
    blocks = max_bits + 1
    bounds = [round(k * 64 / blocks) for k in range(blocks + 1)]

    def rotate(x: np.ndarray, by: int) -> np.ndarray:
        return x << np.uint64(by) | x >> np.uint64(64 - by) if by else x

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pd.concat([pd.DataFrame({"block": [], "fingerprint": []}, dtype="int64"), *batches])
        for block, part in own.groupby("block"):
            start = bounds[block]
            keys = np.sort(rotate(part["fingerprint"].to_numpy().view(np.uint64), start))
            root = np.arange(len(keys))
            for left, right in trie_join(keys, bounds[block + 1] - start, max_bits):
                root = join_roots(root, left, right)
            linked = np.flatnonzero(root != np.arange(len(keys)))
            back = rotate(keys, 64 - start if start else 0).view(np.int64)
            yield pd.DataFrame({"a": back[linked], "b": back[root[linked]]})

    values = F.array(*[
        F.struct(
            F.lit(k).alias("block"),
            F.shiftrightunsigned(F.shiftleft("fingerprint", bounds[k]), 64 - bounds[k + 1] + bounds[k]).alias("value"),
        )
        for k in range(blocks)
    ])
    return (
        prints.select("fingerprint", F.explode(values).alias("at"))
        .select("fingerprint", "at.*")
        .repartition("block", "value")
        .select(F.col("block").cast("long"), "fingerprint")
        .mapInPandas(links, "a long, b long")
    )


def document_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = fingerprints(part.column("text"), shingle_words).view(np.int64)
                columns = [part.column("doc_id"), part.column("text_hash"), pa.array(found)]
                yield pa.record_batch(columns, names=["doc_id", "text_hash", "fingerprint"])

    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string")
    ).mapInArrow(prints, "doc_id long, text_hash long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` (signed) and the smallest ``doc_id`` reachable over links.

    ``text_hash`` tells rows with one id apart; ``component`` is the same for all linked rows.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents
    link if their fingerprints differ in at most ``max_bits``; texts that are null or
    hold no word have fingerprint zero and link like any other. A null id takes
    part but names a component only if all its ids are null. Repeated rows stay.
    """
    # stored, since three steps read them
    prints = materialize(document_fingerprints(docs, shingle_words))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = near_links(classes.select("fingerprint"), max_bits)
    components = connected_components(links)
    named = classes.join(components, classes["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(lowest, "component").select("fingerprint", "component_id", "component")
    return prints.join(by_print, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "component")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest ``doc_id``, null last."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    joined = docs.withColumn("_own", F.xxhash64("text")).join(
        kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_hash"))
    )
    return joined.dropDuplicates(["_id", "_hash"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints over four-word shingles are linked at four bits or fewer."""
    groups = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, max_bits=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
