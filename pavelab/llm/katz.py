"""A Katz back-off language model over words, trained and applied as Spark jobs.

The model is a bigram model with discounted counts, kept for every pair of words that the
training texts hold. Good-Turing estimates discount counts of up to ``MOST``; a pair that was
not seen backs off to the word's own probability, with the weight that makes each context sum to one:

    P(v | u) = kept(u, v) / total(u)  if the pair was seen, else  back_off(u) * P(v)

Words that were never seen share the mass that the discounts of single words leave. A text's score
is a sum over its words and its pairs: each word adds ``log P(v)``, and each pair adds what its own
probability differs from that. Pairs lie in blocks that grow in number with the corpus. All
pairs of a context share a block, which so knows the context's weight; only those of the most frequent contexts
are spread, and their weights are kept apart.

Frequent words have small numbers, others a 64-bit hash. So sorted pairs pack into a few bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavelab.llm.words import hash_words, mix, slices, split_words, text_numbers
from pavelab.sources.storage import materialize

#: counts above this are trusted as they are
MOST = 5
#: hashes of words have this bit, numbers of frequent words do not
IS_WORD = np.uint64(1 << 63)
END = IS_WORD  # stands for the end of a text
START = np.uint64(0)  # the context of a text's first word
ALONE = np.uint64(1 << 62)  # the context under which a word's own count is kept
#: a context of at least one in this many tokens has its pairs spread over all blocks
SPREAD = 1024
TOKENS_A_BLOCK = 8_000_000


def discounts(of_count: dict[int, int]) -> list[float]:
    """Katz's factor for each count up to ``MOST`` (0 first), from how many items have each count.

    Where the estimates are out of order, as in very small corpora, 0.5 is taken off each count.
    """
    n = [0, *(of_count.get(r, 0) for r in range(1, MOST + 2))]
    plain = [1.0] + [1 - 0.5 / r for r in range(1, MOST + 1)]
    if not all(n[1:]):
        return plain
    tail = (MOST + 1) * n[MOST + 1] / n[1]
    factors = [((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if tail != 1 else 0 for r in range(1, MOST + 1)]
    return [1.0, *factors] if all(0 < f < 1 for f in factors) else plain


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lowered words, each text closed by its end, and where texts begin."""
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words) | IS_WORD
    hashes[hashes == END] += np.uint64(1)
    return np.insert(hashes, offsets[1:], END), offsets + np.arange(len(offsets))


def contexts(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The word before each token."""
    before = np.concatenate([[START], words[:-1]])
    before[offsets[:-1]] = START
    return before


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, the first one best ascending, as differences and with bytes of like weight together."""
    table = np.array([c.astype(np.uint64) for c in columns])
    table[0, 1:] = np.diff(table[0])
    planes = np.ascontiguousarray(table.astype("<u8", copy=False).view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1))
    return planes.nbytes.to_bytes(8, "little") + pa.Codec("zstd", 3).compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes, columns: int) -> np.ndarray:
    plain = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd")
    table = np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1)).view("<u8")[..., 0]
    table[0] = np.cumsum(table[0], dtype=np.uint64)
    return table


def unpack_all(packed: list[bytes], columns: int) -> np.ndarray:
    return np.concatenate([np.zeros((columns, 0), np.uint64), *[unpack(data, columns) for data in packed]], axis=1)


def deal(block: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each block's share of the columns, packed."""
    order = np.argsort(block, kind="stable")
    block = block[order]
    ends = np.flatnonzero(np.diff(block, append=-1)) + 1
    for start, end in zip([0, *ends], ends):
        yield int(block[start]), pack(*[c[order[start:end]] for c in columns])


def add_pairs(context: np.ndarray, words: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with their number or the sum of their ``n``."""
    order = np.lexsort((words, context))
    context, words = context[order], words[order]
    new = np.ones(len(order), bool)
    new[1:] = (context[1:] != context[:-1]) | (words[1:] != words[:-1])
    first = np.flatnonzero(new)
    if n is None:
        return context[first], words[first], np.diff(first, append=len(order))
    return context[first], words[first], np.add.reduceat(n[order], first) if len(first) else n


def discounted(n: np.ndarray, factors: list[float]) -> np.ndarray:
    """Counts times their factors."""
    return n * np.array([*factors, 1.0])[np.minimum(n, MOST + 1).astype(np.int64)]


@dataclass(frozen=True)
class Words:
    """The frequent words by hash, with their numbers from 1 on, and all counts by number."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    total: int
    factors: list[float]
    spread: int  # words up to this number, and the start of texts, have their pairs in all blocks

    def number(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return hashes
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], hashes)

    def alone(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probabilities of seen words; ``counts`` are used for those without a number."""
        numbered = words < IS_WORD
        counts = counts.astype(np.int64)
        counts[numbered] = self.counts[words[numbered].astype(np.int64)]
        return discounted(counts, self.factors) / self.total

    def blocks(self, context: np.ndarray, words: np.ndarray, blocks: int) -> np.ndarray:
        everywhere = (context <= self.spread) | (context == ALONE)
        return (mix(context, np.where(everywhere, words, np.uint64(0))) % np.uint64(blocks)).astype(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """``item``, a word's hash, and ``n``; tasks add up their own before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16_000_000):
                items, n = np.unique(tokens(part.column("text"))[0], return_counts=True)
                yield pa.record_batch([items.view(np.int64), n], names=["item", "n"])

    return docs.mapInArrow(count, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, words: Words, blocks: int) -> DataFrame:
    """Packed pieces of all pairs for each ``block``: context, word, count, and the word's own count if it has no number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16_000_000):
                hashes, offsets = tokens(part.column("text"))
                own = words.number(hashes)
                del hashes
                pairs = add_pairs(contexts(own, offsets), own)
                # a word without a number meets all its contexts in one place, to add up its own count
                context = np.where(pairs[1] < IS_WORD, pairs[0], np.uint64(0))
                yield from pieces(deal((mix(pairs[1], context) % np.uint64(blocks)).astype(np.int64), *pairs))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, own, n = add_pairs(*unpack_all([data for b in batches for data in b.column("data").to_pylist()], 3))
        rare = own >= IS_WORD
        items, at = np.unique(own[rare], return_inverse=True)
        sums = np.bincount(at, n[rare], len(items)).astype(np.uint64)
        of_word = np.zeros(len(own), np.uint64)
        of_word[rare] = sums[at]
        table = np.concatenate([[context, own, n, of_word], [np.full(len(items), ALONE), items, sums, sums]], axis=1)
        yield from pieces(deal(words.blocks(table[0], table[1], blocks), *table))

    return docs.mapInArrow(count, PIECE).repartitionById(blocks, "block").mapInArrow(add_up, PIECE)


PIECE = "block int, data binary"


def pieces(dealt: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
    for block, data in dealt:
        yield pa.record_batch([pa.array([block], pa.int32()), [data]], names=["block", "data"])


def context_sums(table: DataFrame, words: Words) -> dict[int, np.ndarray]:
    """For each spread context, and under -1 for all: tokens, pairs of each count up to ``MOST + 1``, probability of the words seen after it."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((words.spread + 2, MOST + 3))
        for batch in batches:
            for data in batch.column("data").to_pylist():
                context, own, n, of_word = unpack(data, 4)
                pair = context != ALONE
                context, n, seen = context[pair], n[pair].astype(np.int64), words.alone(own[pair], of_word[pair])
                # the last row is for all other contexts
                row = np.minimum(context, np.uint64(words.spread + 1)).astype(np.int64)
                sums[:, 0] += np.bincount(row, n, len(sums))
                sums[:, -1] += np.bincount(row, seen, len(sums))
                few = n <= MOST + 1
                np.add.at(sums, (row[few], n[few]), 1)
        yield pa.record_batch([np.arange(len(sums)), pa.array(sums.tolist())], names=["context", "sums"])

    each = [F.sum(F.get("sums", F.lit(k))) for k in range(MOST + 3)]
    found = table.mapInArrow(add_up, "context long, sums array<double>").groupBy("context").agg(*each).collect()
    sums = {r[0]: np.array(r[1:]) for r in found}
    return sums | {-1: sum(sums.values(), np.zeros(MOST + 3))}


def by_count(sums: np.ndarray) -> dict[int, int]:
    return {r: int(sums[r]) for r in range(1, MOST + 2)}


def back_off(total: np.ndarray, kept: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each context's total, one more where the discounts leave nothing, and the logarithm of its back-off weight."""
    total = np.where(kept < total, total, total + 1)
    return total, np.log10((1 - kept / total) / (1 - seen))


class Block:
    """Some blocks' pairs by key, with their counts and what each adds to a score, and the weights of their contexts."""

    def __init__(self, packed: list[bytes], words: Words, factors: list[float], spread: np.ndarray):
        context, own, self.counts, of_word = unpack_all(packed, 4)
        alone, kept = words.alone(own, of_word), discounted(self.counts, factors)
        self.contexts, at = np.unique(context, return_inverse=True)
        size = len(self.contexts)
        totals, self.weights = back_off(*[np.bincount(at, np.where(context == ALONE, 0, x), size) for x in (self.counts, kept, alone)])
        is_spread = self.contexts <= words.spread
        totals[is_spread], self.weights[is_spread] = spread[:, self.contexts[is_spread].astype(np.int64)]
        self.spread = spread[1]
        self.values = np.where(context == ALONE, np.log10(alone), np.log10(kept) - np.log10(totals[at]) - np.log10(alone))
        self.keys = mix(context, own)
        order = np.argsort(self.keys)
        self.keys, self.counts, self.values = self.keys[order], self.counts[order], self.values[order]

    @staticmethod
    def find(table: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the items that the table has, and whether it has each."""
        if not len(table):
            return np.zeros(0, np.int64), np.zeros(len(items), bool)
        at = np.minimum(np.searchsorted(table, items), len(table) - 1)
        found = table[at] == items
        return at[found], found

    def look_up(self, context: np.ndarray, own: np.ndarray, unseen: float) -> tuple[np.ndarray, np.ndarray]:
        """What each pair adds to a score, and the counts of words that are asked for alone."""
        values, counts = np.where(context == ALONE, unseen, 0.0), np.zeros(len(context))
        near = context < len(self.spread)
        values[near] = self.spread[context[near].astype(np.int64)]
        at, found = self.find(self.contexts, np.where(near | (context == ALONE), IS_WORD - np.uint64(1), context))
        values[found] = self.weights[at]
        at, found = self.find(self.keys, mix(context, own))
        values[found], counts[found] = self.values[at], self.counts[at]
        return values, np.where(context == ALONE, counts, 0)


class KatzModel:
    """Trained on the texts of ``docs``; a null text counts as empty.

    ``table`` (block, data) holds every pair, and every word without a number. Words that make up at least one in
    ``2 ** common_bits`` tokens have numbers and are kept here; that changes where words are looked up, not the scores.
    """

    def __init__(self, docs: DataFrame, common_bits: int = 21):
        docs = docs.select(F.col("text").cast("string"))
        words = materialize(count_words(docs), packed=True)
        self.tokens, self.types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        few = dict(map(tuple, words.where(F.col("n") <= MOST + 1).groupBy("n").count().collect()))
        factors = discounts(few)
        kept = self.tokens - sum((1 - factors[n]) * n * few.get(n, 0) for n in range(1, MOST + 1))
        # one token is set aside for unseen words where the discounts leave nothing
        total = self.tokens if kept < self.tokens else self.tokens + 1
        self.unseen = 1 - kept / total
        # at most 2 ** common_bits rows
        common = words.where(F.col("n") * 2**common_bits >= self.tokens).toArrow()
        hashes, counts = (common.column(c).to_numpy().astype(np.int64) for c in ("item", "n"))
        order = np.lexsort((hashes, -counts))
        hashes, counts = hashes[order].view(np.uint64), counts[order]
        by_hash = np.argsort(hashes)
        self.words = Words(
            hashes[by_hash], (by_hash + 1).astype(np.uint32), np.insert(counts, 0, 0), total, factors, int((counts * SPREAD >= self.tokens).sum())
        )
        self.blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), self.tokens // TOKENS_A_BLOCK)
        self.table = materialize(count_pairs(docs, self.words, self.blocks), packed=True)
        sums = context_sums(self.table, self.words)
        self.factors = discounts(by_count(sums[-1]))
        spread = np.array([sums.get(k, np.zeros(MOST + 3)) for k in range(self.words.spread + 1)])
        cut = sum((1 - self.factors[n]) * n * spread[:, n] for n in range(1, MOST + 1))
        self.spread = np.where(spread[:, 0] > 0, back_off(spread[:, 0], spread[:, 0] - cut, spread[:, -1]), 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's text: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

        Scores are log10 probabilities. The base is a word model with 0.1 added to each count.
        Rows may share ids; other columns are ignored.
        """
        words, blocks, factors, spread, unseen = self.words, self.blocks, self.factors, self.spread, np.log10(self.unseen)
        base_total = self.tokens + 0.1 * (self.types + 1)

        def message(dealt: Iterator[tuple[int, bytes]], kind: str) -> Iterator[pa.RecordBatch]:
            for block, data in dealt:
                columns = [[data] if k == kind else pa.nulls(1, pa.binary()) for k in ("data", "asked", "sums")]
                yield pa.record_batch([pa.array([block], pa.int32()), *columns], names=["block", "data", "asked", "sums"])

        def base(counts: np.ndarray) -> np.ndarray:
            return np.log10((counts + 0.1) / base_total)

        def deal_sums(rows: np.ndarray, ids: np.ndarray, named: np.ndarray, *sums: np.ndarray) -> Iterator[tuple[int, bytes]]:
            bits = [np.asarray(x, np.float64).view(np.uint64) for x in sums]
            return deal(rows.astype(np.int64) % blocks, rows.astype(np.uint64), ids.astype(np.int64).view(np.uint64), named.astype(np.uint64), *bits)

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Score frequent words by themselves, and send pairs and other words to the table's blocks."""
            for batch in batches:
                for part in slices(batch, "text", 6_000_000):
                    hashes, offsets = tokens(part.column("text"))
                    own, text = words.number(hashes), text_numbers(offsets)
                    numbered = own < IS_WORD
                    counts = words.counts[own[numbered].astype(np.int64)]
                    alone = np.log10(discounted(counts, words.factors) / words.total)
                    sums = [np.bincount(text[numbered], w, part.num_rows) for w in (alone, base(counts), np.ones(len(counts)))]
                    rows, ids = part.column("row_id").to_numpy(), part.column("doc_id")
                    named = pc.is_valid(ids).to_numpy(zero_copy_only=False)
                    yield from message(deal_sums(rows, pc.fill_null(ids, 0).to_numpy(), named, *sums, np.diff(offsets)), "sums")
                    context = np.concatenate([contexts(own, offsets), np.full((~numbered).sum(), ALONE)])
                    own, text = np.concatenate([own, own[~numbered]]), np.concatenate([text, text[~numbered]])
                    order = np.argsort(text, kind="stable")
                    context, own, text = context[order], own[order], text[order]
                    yield from message(deal(words.blocks(context, own, blocks), rows[text].astype(np.uint64), context, own), "asked")

        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Look pairs up in this block of the table; one that is not there adds its context's weight."""
            found = {"data": [], "asked": [], "sums": []}
            for batch in batches:
                for kind, packed in found.items():
                    packed += batch.column(kind).drop_null().to_pylist()
            block = Block(found.pop("data"), words, factors, spread)
            done = []
            for data in found["asked"]:
                rows, context, own = unpack(data, 3)
                values, counts = block.look_up(context, own, unseen)
                first = np.flatnonzero(np.diff(rows, prepend=rows[:1] + np.uint64(1)))
                single = context == ALONE
                sums = [np.add.reduceat(x, first) for x in (values, np.where(single, base(counts), 0), counts > 0)]
                done.append(np.array([rows[first].astype(np.int64), *[np.asarray(x, np.float64).view(np.int64) for x in sums]]))
            if done:
                rows, *sums = np.concatenate(done, axis=1)
                none = np.zeros(len(rows))
                yield from pieces(deal_sums(rows, none, none, *[x.view(np.float64) for x in sums], none))
            # sums of frequent words already lie in the block of their rows
            yield from pieces((int(unpack(data, 7)[0, 0] % np.uint64(blocks)), data) for data in found["sums"])

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Add up each text's sums from all blocks."""
            found = unpack_all([data for b in batches for data in b.column("data").to_pylist()], 7)
            rows, row = np.unique(found[0], return_inverse=True)
            ids, valid = np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
            named = found[2] == 1
            ids[row[named]], valid[row[named]] = found[1, named].view(np.int64), True
            score, base_score, known, size = (np.bincount(row, values, len(rows)) for values in found[3:].view(np.float64))
            yield pa.record_batch(
                [pa.array(ids, mask=~valid), size.astype(np.int64), known.astype(np.int64), base_score, score],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

        keyed = docs.select(
            F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), F.col("text").cast("string")
        )
        none = F.lit(None).cast("binary")
        parts = (
            keyed.mapInArrow(ask, "block int, data binary, asked binary, sums binary")
            .union(self.table.select("block", "data", none, none))
            .repartitionById(blocks, "block")
            .mapInArrow(answer, PIECE)
            .repartitionById(blocks, "block")
            .mapInArrow(total, "doc_id long, n_tokens long, n_known long, base_score double, score double")
        )
        return parts.select(
            "doc_id", "n_tokens", "n_known", F.lit(self.tokens).cast("long").alias("train_tokens"), "base_score", "score"
        )


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on nine tenths of the documents, picked by a checksum of the id, and score all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scores = KatzModel(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
