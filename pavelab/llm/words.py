"""Words of whole text columns as flat arrays, for use inside tasks.

A word is a run of characters other than space and the ASCII control
characters 9 to 13. Every function takes one Arrow batch, so memory follows
the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: the same words for regular expressions in Python and in Spark SQL
WORD = r"[^\x20\x09-\x0D]+"


#: white space as Unicode defines it, for tokenizers that split at it
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slices(batch: pa.RecordBatch, column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the batch, and where each text's words begin (one more entry than texts).

    A null or blank text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(as_array(texts), ""))
    words = pc.list_flatten(lists)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    # a text that begins or ends with white space has an empty string there
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), before[ends.astype(np.int64)]


def hash_words(words: pa.Array) -> np.ndarray:
    """One unsigned 64-bit hash per word, the same in every process."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = as_array(words.dictionary_encode())
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct.astype(object), categorize=False)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def text_numbers(offsets: np.ndarray) -> np.ndarray:
    """For each word, the position of its text in the batch."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned 64-bit hashes; the order matters."""
    with np.errstate(over="ignore"):
        x = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(32))) + np.asarray(b, np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))
