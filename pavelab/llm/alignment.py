"""Align the tokens of two tokenizers over the same texts.

Both tokenizations end a token at many of the same bytes. These common ends cut a text into
groups of tokens that cover the same bytes. A stretch of text becomes a fragment: the tokens up to its first common
end, the closed groups after it, and the tokens behind the last one, which the next fragment
completes. Joining neighbouring fragments is associative, so a very long text is cut into byte ranges that
separate tasks align, and the results are joined as a tree. In other texts the fragments are words, which are always
closed, so each distinct word is aligned once.

How many documents link two ids is counted over all documents. Texts are tokenized once: what
the counts are needed for is kept by parts of the corpus, and each part looks its distinct pairs up.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab.llm.bpe import byte_letters
from pavelab.llm.words import slices, text_numbers
from pavelab.sources.storage import materialize

#: no token of either tokenizer spans such a space and the character before it
CUT = re.compile(r"(?<=\S) ")
PIECE_SPACE = "▁"
#: aligned words that a task remembers
REMEMBERED = 150_000
#: bytes of text in one part, which bounds what a task holds at once
PART_BYTES = 1_500_000
SHIFT = np.int64(32)  # a pair of ids is one number, the first tokenizer's id in front
JOINED_AT_ONCE = 8

FRAGMENT = (
    "doc_id long, text_hash long, copies long, n long, ended boolean, first_a array<int>, first_b array<int>, last_a array<int>, "
    "last_b array<int>, n_a long, n_b long, groups array<string>, n_groups long, pairs array<long>, times array<long>"
)
PART = (
    "doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>, "
    "pairs array<long>, n_docs array<long>, ends array<long>, at array<int>, times array<int>"
)
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class TokenizerPair:
    """Both tokenizers, loaded once for each task."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        letters = byte_letters()
        with open(byte_level, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.bytes_a = {n: bytes(letters.get(c, 63) for c in token) for token, n in vocabulary.items()}
        self.b = SentencePieceProcessor(model_file=pieces)
        self.space = self.b.piece_to_id(PIECE_SPACE)
        size = self.b.get_piece_size()
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(n) else p.replace(PIECE_SPACE, " ").encode()
            for n, p in enumerate(self.b.id_to_piece(list(range(size))))
        ]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both for ``text``, which begins with the added space; None if either does not give its bytes back."""
        a = self.a.encode(text, add_special_tokens=False).ids
        b = self.b.encode(text[1:], num_threads=1) if len(text) > 1 else [self.space]
        parts_a, parts_b = [self.bytes_a[n] for n in a], [self.bytes_b[n] for n in b]
        raw = text.encode()
        if b"".join(parts_a) != raw or b"".join(parts_b) != raw:
            return None
        return np.array(a, np.int64), np.cumsum([*map(len, parts_a)]), np.array(b, np.int64), np.cumsum([*map(len, parts_b)])


def grouped(ids: np.ndarray, group: np.ndarray, n_groups: int) -> pa.Array:
    """The ids of each group in order, joined by commas."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=n_groups))]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(ends, pa.array(ids).cast(pa.string())), ",")


def links(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair of ids and number of links for all ids that share a group. Equal ids of a group are taken together."""
    def counted(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, times = np.unique(group << SHIFT | ids, return_counts=True)
        return keys >> SHIFT, keys & 0xFFFFFFFF, times

    (ga, ia, ta), (gb, ib, tb) = counted(a, group_a), counted(b, group_b)
    first, last = np.searchsorted(gb, ga), np.searchsorted(gb, ga, "right")
    left = np.repeat(np.arange(len(ga)), last - first)
    right = np.arange(len(left)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[left]
    return ga[left], ia[left] << SHIFT | ib[right], ta[left] * tb[right]


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its times."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(times, starts) if len(starts) else times


@dataclass
class Fragment:
    """Aligned tokens of a stretch of text. ``first`` ends with the first common end, if ``ended``."""

    ended: bool = False
    first: tuple[list[int], list[int]] = field(default_factory=lambda: ([], []))
    last: tuple[list[int], list[int]] = field(default_factory=lambda: ([], []))
    n_a: int = 0
    n_b: int = 0
    groups: list[str] = field(default_factory=list)  # closed ones; each entry holds one or more
    n_groups: int = 0
    pairs: Counter = field(default_factory=Counter)

    def close(self, a: list[int], b: list[int]) -> None:
        self.n_a += len(a)
        self.n_b += len(b)
        self.n_groups += 1
        self.groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
        times_b = Counter(b)
        for x, n in Counter(a).items():
            for y, m in times_b.items():
                self.pairs[x << 32 | y] += n * m

    def __add__(self, other: Fragment) -> Fragment:
        """This fragment and the one right behind it."""
        open_part = self.last if self.ended else self.first
        joined = (open_part[0] + other.first[0], open_part[1] + other.first[1])
        if not self.ended:
            return Fragment(other.ended, joined, other.last, other.n_a, other.n_b, other.groups, other.n_groups, other.pairs)
        whole = Fragment(True, self.first, self.last, self.n_a, self.n_b, [*self.groups], self.n_groups, self.pairs.copy())
        if not other.ended:
            whole.last = joined
            return whole
        whole.close(*joined)
        whole.last = other.last
        whole.n_a, whole.n_b, whole.n_groups = whole.n_a + other.n_a, whole.n_b + other.n_b, whole.n_groups + other.n_groups
        whole.groups += other.groups
        whole.pairs.update(other.pairs)
        return whole

    @classmethod
    def of(cls, a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> Fragment:
        common = np.intersect1d(ends_a, ends_b)
        places = [np.searchsorted(ends, common, "right") for ends in (ends_a, ends_b)]
        found = cls()
        before = (0, 0)
        for here in zip(*(p.tolist() for p in places), strict=True):
            part = a[before[0] : here[0]].tolist(), b[before[1] : here[1]].tolist()
            if found.ended:
                found.close(*part)
            else:
                found.ended, found.first = True, part
            before = here
        rest = a[before[0] :].tolist(), b[before[1] :].tolist()
        if found.ended:
            found.last = rest
        else:
            found.first = rest
        return found


class WordAligner:
    """Aligns texts word by word and remembers the words."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.valid: list[np.ndarray] = []
        self.groups: list[pa.Array] = []
        self.counts: list[np.ndarray] = []
        self.pair_words: list[np.ndarray] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def tokens(self, words: list[str]) -> Iterator[tuple[list[str], tuple | None]]:
        """Encode many words at once, in texts of some thousand characters, and one by one where that fails."""
        if len(words) > 1 and (found := self.tokenizers.encode("".join(words))) is None:
            middle = len(words) // 2
            yield from self.tokens(words[:middle])
            yield from self.tokens(words[middle:])
        else:
            yield words, found if len(words) > 1 else self.tokenizers.encode(words[0])

    def learn(self, words: list[str]) -> None:
        # a word with white space behind it would run into the next one
        alone = [w for w in words if w[-1].isspace()]
        others = [w for w in words if not w[-1].isspace()]
        sizes = np.fromiter((n // 4000 for n in accumulate(map(len, others))), np.int64, len(others))
        bounds = [*np.flatnonzero(np.diff(sizes, prepend=-1)), len(others)]
        batches = [others[i:j] for i, j in zip(bounds, bounds[1:])] + [[w] for w in alone]
        known, columns, base, lengths, valid = [], [], 0, [], []
        for batch in batches:
            for part, found in self.tokens(batch):
                known += part
                sizes = [len(w.encode()) for w in part]
                lengths += sizes
                valid += [found is not None] * len(part)
                if found is not None:
                    a, ends_a, b, ends_b = found
                    columns.append((a, ends_a + base, b, ends_b + base))
                base += sum(sizes)
        for w in known:
            self.number[w] = len(self.number)
        a, ends_a, b, ends_b = (np.concatenate(c) for c in zip(*columns)) if columns else [np.zeros(0, np.int64)] * 4
        common = np.intersect1d(ends_a, ends_b)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        word = np.searchsorted(np.cumsum(lengths), common)  # of each group
        text = pc.binary_join_element_wise(grouped(a, group_a, len(common)), grouped(b, group_b, len(common)), "|")
        n_groups = np.bincount(word, minlength=len(known))
        ends = np.concatenate([[0], np.cumsum(n_groups)]).astype(np.int32)
        self.groups.append(pc.binary_join(pa.ListArray.from_arrays(ends, text), ";"))
        group, pair, times = links(a, group_a, b, group_b)
        keys = word[group]
        # pairs of a word lie together, as groups are in order
        self.pair_words.append(np.bincount(keys, minlength=len(known)))
        self.pairs.append(pair)
        self.times.append(times)
        per_word = [np.bincount(word[g], minlength=len(known)) for g in (group_a, group_b)]
        n_links = np.bincount(keys, weights=times, minlength=len(known)).astype(np.int64)
        self.counts.append(np.stack([*per_word, n_groups, n_links], axis=1))
        self.valid.append(np.array(valid, bool))

    def table(self, lists: list) -> np.ndarray:
        lists[:] = [np.concatenate(lists)]
        return lists[0]

    def align(self, ids: list, texts: list[str | None], keep_groups: bool) -> pa.RecordBatch:
        """One part of the corpus as a row."""
        if len(self.number) > REMEMBERED:
            self.forget()
        words = [[" " + w for w in CUT.split(t)] if t else [] for t in texts]
        fresh = list(dict.fromkeys(w for own in words for w in own if w not in self.number))
        if fresh:
            self.learn(fresh)
        number = self.number
        ends = np.concatenate([[0], np.cumsum([*map(len, words)])])
        used = np.fromiter((number[w] for own in words for w in own), np.int64, int(ends[-1]))
        text_of = text_numbers(ends)
        if not len(used):
            return part_row(ids, np.zeros((len(ids), 4), np.int64), [""] * len(ids), used, used, used, keep_groups)
        bad = np.bincount(text_of[~self.table(self.valid)[used]], minlength=len(ids)) > 0
        good = ~bad[text_of]
        used, text_of = used[good], text_of[good]
        sizes = np.bincount(text_of, minlength=len(ids))
        self.groups = [pa.concat_arrays(self.groups)]
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), self.groups[0].take(pa.array(used)))
        groups = pc.binary_join(lists, ";").to_pylist()
        # each text's distinct words with how often they occur, then their pairs
        keys, times = np.unique(text_of << SHIFT | used, return_counts=True)
        text_of, used = keys >> SHIFT, keys & 0xFFFFFFFF
        per_word, own = self.table(self.counts)[used] * times[:, None], np.zeros((len(ids), 4), np.int64)
        for c in range(4):
            own[:, c] = np.bincount(text_of, weights=per_word[:, c], minlength=len(ids))
        n_pairs = self.table(self.pair_words)
        starts = np.cumsum(n_pairs) - n_pairs
        counts = n_pairs[used]
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[used], counts)
        return part_row(
            ids, own, groups, np.repeat(text_of, counts), self.table(self.pairs)[at], self.table(self.times)[at] * np.repeat(times, counts), keep_groups
        )


def part_row(
    ids: list, counts: np.ndarray, groups: list[str], text_of: np.ndarray, pairs: np.ndarray, times: np.ndarray, keep_groups: bool
) -> pa.RecordBatch:
    """A part's texts, and which of its distinct pairs each of them links how often."""
    distinct, at = np.unique(pairs, return_inverse=True)
    keys, times = summed(text_of << SHIFT | at, times)
    text_of, at = keys >> SHIFT, keys & 0xFFFFFFFF
    columns = [
        ids, *counts.T, groups if keep_groups else [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
        distinct, np.bincount(at, minlength=len(distinct)), np.cumsum(np.bincount(text_of, minlength=len(ids))), at.astype(np.int32), times.astype(np.int32),
    ]
    types = [pa.int64()] * 5 + [pa.string()] + [pa.int64()] * 3 + [pa.int32()] * 2
    names = [c.split()[0] for c in PART.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([c], pa.list_(t)) for c, t in zip(columns, types, strict=True)], names)


def short_texts(load: Callable[[], TokenizerPair], keep_groups: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = WordAligner(load())
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                yield aligner.align(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), keep_groups)

    return run


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut ``text`` into ranges of about ``size`` bytes, anywhere in a word.

    Gives for each the words that it touches, and where in their bytes the range begins and ends. A word
    that is longer than a range stays whole.
    """
    words = [" " + w for w in CUT.split(text)]
    ends = np.cumsum([len(w.encode()) for w in words])
    at, first = 0, 0
    while at < ends[-1]:
        last = int(np.searchsorted(ends, min(at + size, ends[-1])))
        start = int(ends[first - 1]) if first else 0
        longest = last if len(words[last]) < size else None
        to = int(ends[last]) if longest is None else min(at + size, int(ends[-1]))
        yield "".join(words[first : last + 1]), at - start, to - start
        at = to
        first = last + (to == ends[last])


def fragment_rows(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of document id, hash of its text, number of equal rows, number of the fragment, and the fragment or None."""
    records = []
    for doc_id, text_hash, copies, n, f in rows:
        record = dict(doc_id=doc_id, text_hash=text_hash, copies=copies, n=n)
        if f is not None:
            record |= dict(
                ended=f.ended, first_a=f.first[0], first_b=f.first[1], last_a=f.last[0], last_b=f.last[1], n_a=f.n_a, n_b=f.n_b,
                groups=[";".join(f.groups)] if f.groups else [], n_groups=f.n_groups, pairs=[*f.pairs], times=[*f.pairs.values()],
            )
        records.append(record)
    scalar = {"long": pa.int64(), "boolean": pa.bool_()}
    arrays = {"array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    schema = pa.schema([(name, (scalar | arrays)[kind]) for name, kind in (c.split() for c in FRAGMENT.split(", "))])
    return pa.RecordBatch.from_pylist(records, schema)


def read_fragment(row: dict) -> Fragment | None:
    """None stands for a stretch that a tokenizer does not give back."""
    if row["ended"] is None:
        return None
    return Fragment(
        row["ended"], (row["first_a"], row["first_b"]), (row["last_a"], row["last_b"]), row["n_a"], row["n_b"], row["groups"],
        row["n_groups"], Counter(dict(zip(row["pairs"], row["times"], strict=True))),
    )


def long_texts(docs: DataFrame, load: Callable[[], TokenizerPair], size: int, keep_groups: bool) -> DataFrame:
    """Parts of one document each, aligned range by range in separate tasks and joined as a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, text, text_hash, copies = (batch.column(c)[row].as_py() for c in ("doc_id", "text", "text_hash", "copies"))
                for n, (words, start, end) in enumerate(byte_ranges(text, size)):
                    yield pa.RecordBatch.from_pylist([dict(
                        doc_id=doc_id, text_hash=text_hash, copies=copies, n=n, words=words, start=start, end=end
                    )], pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("copies", pa.int64()), ("n", pa.int64()),
                                   ("words", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load()
        for batch in batches:
            for row in range(batch.num_rows):
                *key, words, start, end = (c[row].as_py() for c in batch.columns)
                found = tokenizers.encode(words)
                if found is not None:
                    # a token belongs to the range in which it ends
                    inside = [(start < ends) & (ends <= end) for ends in (found[1], found[3])]
                    found = Fragment.of(*(column[inside[k // 2]] for k, column in enumerate(found)))
                yield fragment_rows([(*key, found)])

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["n"])
        parts = [read_fragment(r) for r in rows]
        joined = None if None in parts else reduce(Fragment.__add__, parts)
        head = rows[0]
        return pa.Table.from_batches([fragment_rows([(head["doc_id"], head["text_hash"], head["copies"], head["n"] // JOINED_AT_ONCE, joined)])])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts, groups, pairs = np.zeros((1, 4), np.int64), "", Counter()
                if row["ended"]:
                    # an empty fragment that has just ended closes the first group
                    full = Fragment(ended=True) + read_fragment(row)
                    counts[0] = full.n_a, full.n_b, full.n_groups, sum(full.pairs.values())
                    groups, pairs = ";".join(full.groups), full.pairs
                keys, times = (np.array([*c], np.int64) for c in (pairs.keys(), pairs.values()))
                for _ in range(row["copies"]):
                    yield part_row([row["doc_id"]], counts, [groups], np.zeros(len(keys), np.int64), keys, times, keep_groups)

    ranges = docs.groupBy("doc_id", "text").agg(F.count("*").alias("copies")).withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        cut, "doc_id long, text_hash long, copies long, n long, words string, start long, end long"
    )
    # a fixed number of tasks: the ranges are small, but costly to tokenize
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(ranges.repartition(tasks, "doc_id", "text_hash", "n").mapInArrow(align, FRAGMENT))
    most = found.agg(F.max("n")).first()[0] or 0
    while most:
        found = found.groupBy("doc_id", "text_hash", F.floor(F.col("n") / JOINED_AT_ONCE)).applyInArrow(join, FRAGMENT)
        most //= JOINED_AT_ONCE
    return found.mapInArrow(whole, PART)


def align_documents(docs: DataFrame, byte_level: str, pieces: str, range_bytes: int = 1 << 16, keep_groups: bool = False) -> DataFrame:
    """One row per row of ``docs``: how the tokens of two tokenizers match in its ``text``.

    ``byte_level`` is the file of a byte-level tokenizer, which gets a space before the text;
    ``pieces`` that of a piece tokenizer, which adds one itself. Columns: ``doc_id``; ``n_a`` and ``n_b``, tokens;
    ``n_groups``; ``n_links``, pairs of tokens that share a group; ``n_best``, links whose pair of ids as many documents hold as
    any pair with the same first id; ``count_sum``, over all links the number of documents that hold their pair; and
    ``groups``, such as ``12,7|9;3|4,5``, or with ``keep_groups`` off its SHA-256.

    Null and empty texts have no tokens, nor have texts that a tokenizer does not give back byte by byte. They get zeros and
    an empty string. Repeated rows count as documents of their own. Other columns are ignored. Texts longer than
    ``range_bytes`` are aligned in ranges of that size.
    """
    def load() -> TokenizerPair:
        return TokenizerPair(byte_level, pieces)

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    short_parts = docs.where(~long).mapInArrow(short_texts(load, keep_groups), PART)
    parts = materialize(short_parts.union(long_texts(docs.where(long), load, range_bytes, keep_groups)).withColumn("part", F.monotonically_increasing_id()))

    held = parts.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.n_docs").alias("docs"))
    first_id = F.shiftright("pair", int(SHIFT))
    held = materialize(held)
    # one row for each id of a vocabulary
    highest = held.groupBy(first_id.alias("first_id")).agg(F.max("docs").alias("highest"))
    judged = held.join(F.broadcast(highest), first_id == F.col("first_id")).select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    looked_up = parts.select("part", F.posexplode("pairs").alias("place", "pair")).join(judged, "pair").select(F.col("part").alias("of_part"), "place", "docs", "best")

    def finish(part: pa.Table, counts: pa.Table) -> pa.Table:
        row = {c: part.column(c).combine_chunks().flatten() for c in part.column_names if c != "part"}
        order = np.argsort(counts.column("place").to_numpy())
        docs, best = (counts.column(c).to_numpy()[order].astype(np.int64) for c in ("docs", "best"))
        at, times = row["at"].to_numpy(), row["times"].to_numpy().astype(np.int64)
        sums = [np.concatenate([[0], np.cumsum(values[at] * times)]) for values in (best, docs)]
        ends = np.concatenate([[0], row["ends"].to_numpy()])
        return pa.table(
            [row["doc_id"], *(row[c] for c in COUNTS), *(s[ends[1:]] - s[ends[:-1]] for s in sums), row["groups"]],
            ["doc_id", *COUNTS, "n_best", "count_sum", "groups"],
        )

    return parts.groupBy("part").cogroup(looked_up.groupBy("of_part")).applyInArrow(
        finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )


def corpus_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer align in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return aligned.withColumnRenamed("groups", "groups_sha256")
