"""Pack tokenized documents into training sequences of several lengths.

Each document is cut into full windows and a rest. Rests go to the tier whose
context size is the smallest that holds them; the tiers are packed from the
longest down, and what a window has left is filled from the same or shorter
tiers, cutting one piece where no whole one fits. Sequences of one tier are
then dealt to training steps of equal token counts and even attention cost.

Tasks pack their own partition as it streams by, so no token is shuffled.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab.llm.words import as_array, slices, split_words

PIECES = """doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,
    offset long, sequence_tokens int, step_id long"""


class Piece(NamedTuple):
    """Part of one document; ``ids`` are little-endian unsigned 32-bit integers."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class ChunkTokenizer:
    """Token ids of whole texts by a tokenizer for which white space always ends a word.

    Distinct runs between white space are encoded once and remembered, up to ``most`` of them;
    runs that differ only in ASCII case or in a closing full stop or comma share their word's ids.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        close = self.tokenizer.model.end_of_word_suffix
        if not close:
            raise ValueError("the vocabulary must mark the ends of words")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[n for token, n in self.tokenizer.get_vocab().items() if token.endswith(close)]] = True
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.most = most

    def learn(self, chunks: set[str]) -> None:
        split = [(chunk, *self.split(chunk)) for chunk in chunks]
        words = {part for _, *parts in split for part in parts}.difference(self.words)
        plain = [word for word in words if word.isalpha() and max(word) < "\u0250"]
        for start in range(0, len(plain), 100):
            self.learn_plain(plain[start : start + 100])
        others = list(words.difference(plain))
        for word, code in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False), strict=True):
            self.words[word] = np.array(code.ids, "<u4").tobytes()
        for chunk, word, close in split:
            self.known[chunk] = self.words[word] + self.words[close]

    def learn_plain(self, words: list[str]) -> None:
        """Encode words of Latin letters as one text; each of them ends where a token ends a word.

        The tokenizer parts some words, such as those with a dotted capital I, so a group
        with more ends than words is encoded word by word.
        """
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(words) or ends[-1] != 4 * len(ids):
            for word, code in zip(words, self.tokenizer.encode_batch(words, add_special_tokens=False), strict=True):
                self.words[word] = np.array(code.ids, "<u4").tobytes()
            return
        data = ids.tobytes()
        for word, start, stop in zip(words, [0, *ends[:-1]], ends, strict=True):
            self.words[word] = data[start:stop]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids begin (one more entry than texts)."""
        words, offsets = split_words(texts)
        coded = as_array(words.dictionary_encode())
        chunks = coded.dictionary.to_pylist()
        new = set(chunks).difference(self.known)
        if len(self.known) + len(new) > self.most:
            self.known, self.words = {}, {}
            new = set(chunks)
        self.learn(new)
        codes = list(map(self.known.__getitem__, chunks))
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        ids, begin = np.frombuffer(b"".join(codes), "<u4"), np.cumsum(sizes) - sizes
        used = coded.indices.to_numpy(zero_copy_only=False)
        sizes = sizes[used]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        # ids of the n-th word follow each other from begin[n] on
        return ids[np.arange(ends[-1]) + np.repeat(begin[used] - ends[:-1], sizes)], ends[offsets]

    @staticmethod
    def split(chunk: str) -> tuple[str, str]:
        word = chunk.rstrip(".,")
        if not word or not word[-1].isalpha():
            return chunk, ""
        return (word.lower() if word.isascii() and word.isalpha() else word), chunk[len(word):]


class TierPacker:
    """Packs a stream of documents; holds about ``pool_tokens`` tokens at a time."""

    def __init__(self, tiers: tuple[int, ...], pool_tokens: int, step_tokens: int, first_id: int):
        if any(size & (size - 1) for size in tiers):
            raise ValueError("context sizes must be powers of two")
        self.tiers = sorted(tiers)
        self.window = self.tiers[-1]
        self.pool_tokens = pool_tokens
        self.step_tokens = step_tokens
        self.sequences, self.steps, self.order = count(first_id), count(first_id), count()
        # of each tier: (length, arrival, piece), shortest first
        self.pools: dict[int, list[tuple[int, int, Piece]]] = {size: [] for size in self.tiers}
        self.held = 0
        self.ready: dict[int, list[list[Piece]]] = {}

    def add(self, piece: Piece) -> Iterator[tuple]:
        full = len(piece.ids) // self.window * self.window
        for at in range(0, full, self.window):
            yield from self.close([self.part(piece, at, at + self.window)])
        if full < len(piece.ids):
            self.route(self.part(piece, full, len(piece.ids)))
        if self.held >= self.pool_tokens:
            yield from self.pack(last=False)

    @staticmethod
    def part(piece: Piece, start: int, end: int) -> Piece:
        return piece._replace(start=piece.start + start, ids=piece.ids[start:end])

    def route(self, piece: Piece) -> None:
        size = next(size for size in self.tiers if size >= len(piece.ids))
        insort(self.pools[size], (len(piece.ids), next(self.order), piece))
        self.held += len(piece.ids)

    def take(self, most: int, size: int) -> Piece | None:
        """The longest waiting piece of at most ``most`` tokens from this tier or a shorter one."""
        for tier in reversed(self.tiers[: self.tiers.index(size) + 1]):
            pool = self.pools[tier]
            if at := bisect_right(pool, most, key=lambda waiting: waiting[0]):
                length, _, piece = pool.pop(at - 1)
                self.held -= length
                return piece
        return None

    def shortest(self, size: int) -> Piece | None:
        for tier in self.tiers[: self.tiers.index(size) + 1]:
            if self.pools[tier]:
                length, _, piece = self.pools[tier].pop(0)
                self.held -= length
                return piece
        return None

    def pack(self, last: bool) -> Iterator[tuple]:
        over: list[Piece] = []
        for size in reversed(self.tiers):
            while self.pools[size]:
                pieces, gap = [], size
                while gap:
                    if piece := self.take(gap, size):
                        pieces.append(piece)
                    elif piece := self.shortest(size):
                        pieces.append(self.part(piece, 0, gap))
                        self.route(self.part(piece, gap, len(piece.ids)))
                    else:
                        break
                    gap -= len(pieces[-1].ids)
                if gap:
                    over += pieces
                else:
                    yield from self.close(pieces)
        if last:
            yield from self.finish(over)
        else:
            for piece in over:
                self.route(piece)

    def finish(self, over: list[Piece]) -> Iterator[tuple]:
        """Put what fills no window into sequences whose lengths are powers of two."""
        left = sum(len(piece.ids) for piece in over)
        while left:
            size = min(self.window, 1 << left.bit_length() - 1)
            pieces, gap = [], size
            while gap:
                piece = over.pop()
                if len(piece.ids) > gap:
                    over.append(self.part(piece, gap, len(piece.ids)))
                    piece = self.part(piece, 0, gap)
                pieces.append(piece)
                gap -= len(piece.ids)
            left -= size
            yield from self.close(pieces)
        for size in list(self.ready):
            yield from self.deal(size)

    def close(self, pieces: list[Piece]) -> Iterator[tuple]:
        size = sum(len(piece.ids) for piece in pieces)
        self.ready.setdefault(size, []).append(pieces)
        if len(self.ready[size]) * size >= 4 * self.step_tokens:
            yield from self.deal(size)

    def deal(self, size: int) -> Iterator[tuple]:
        """Deal waiting sequences of one length to steps, costliest first, back and forth.

        Attention costs the square of each piece's length.
        """
        waiting = sorted(self.ready.pop(size), key=lambda pieces: -sum(len(p.ids) ** 2 for p in pieces))
        steps = [next(self.steps) for _ in range(-(-len(waiting) * size // self.step_tokens))]
        turns = steps + steps[::-1]
        for n, pieces in enumerate(waiting):
            sequence, offset = next(self.sequences), 0
            for p in pieces:
                yield (p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset,
                       size, turns[n % len(turns)])
                offset += len(p.ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: tuple[int, ...] = (512, 1024, 2048, 4096),
    step_tokens: int = 65_536,
    pool_tokens: int = 1_000_000,
) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is a document of just ``end_id``. Each row of ``docs`` is a
    document of its own, repeated ids included. No sequence needs padding: what
    fills no window at the end of a partition goes to short sequences whose
    lengths are powers of two. Ids of sequences and steps are unique.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
        ("sequence_tokens", pa.int32()), ("step_id", pa.int64()),
    ])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = ChunkTokenizer(tokenizer_path)
        packer = TierPacker(tiers, pool_tokens, step_tokens, TaskContext.get().partitionId() << 36)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = tokenizer.encode(part.column("text"))
                for doc_id, start, stop in zip(part.column("doc_id").to_pylist(), offsets, offsets[1:], strict=False):
                    own = np.append(ids[start:stop], end)
                    yield from packer.add(Piece(doc_id, 0, len(own), own))
        yield from packer.pack(last=True)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for row in rows(batches):
            waiting.append(row)
            if len(waiting) == 2000:
                yield pa.record_batch(list(map(list, zip(*waiting, strict=True))), schema=schema)
                waiting = []
        if waiting:
            yield pa.record_batch(list(map(list, zip(*waiting, strict=True))), schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4,096 tokens; each piece is named by a checksum of its ids."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path, end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset", "sequence_tokens", "step_id",
    )
