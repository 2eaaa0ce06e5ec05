"""Repair conversations at least cost, so that turns alternate and no faulty row stays.

A repaired conversation has an optional system row, then user and assistant rows in turn, or
no row at all. Rows can be kept, given the other speaker's role or deleted, and empty ones can be inserted.
What an edit costs depends only on a row's role and fault, so each conversation becomes a sequence of
few symbols. The same runs of symbols occur in very many conversations: a grammar names the
frequent ones, and the cheapest way through each named run is worked out once for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pavelab.sources.storage import materialize

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: what the conversation holds so far: nothing, a system row only, or a last row by user or assistant
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPOKEN = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: who speaks next if the row can be given either role
NEXT = SPOKEN["u"] | SPOKEN["a"]
#: rows for each part of a conversation that is solved as a whole
PART = 256
#: names of grammar rules are taken from here on; no symbol of a row lies there
FIRST_RULE = 0xE000

Rope = str | tuple  # a text, or two ropes one after the other
Transfer = dict[tuple[int, int], tuple[int, Rope]]  # (state before, state after): least cost and its edits


def flat(rope: Rope) -> str:
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += (part[1], part[0])
    return "".join(parts)


def offer(best: dict, key: object, cost: int, edits: Rope) -> None:
    """Keep the cheaper way; of two equal ones that whose edits come first in ASCII order."""
    old = best.get(key)
    if old is None or cost < old[0] or (cost == old[0] and flat(edits) < flat(old[1])):
        best[key] = cost, edits


def chain(first: Transfer, second: Transfer) -> Transfer:
    """Both runs one after the other: a product of matrices with sums for products and minima for sums."""
    best: Transfer = {}
    for (start, middle), (cost, edits) in first.items():
        for (again, end), (more, further) in second.items():
            if middle == again:
                offer(best, (start, end), cost + more, (edits, further))
    return best


def insertions() -> Transfer:
    best: Transfer = {}
    for start in range(4):
        state = start
        for n in range(3):
            offer(best, (start, state), INSERT * n, "I" * n)
            state = NEXT[state]
    return best


def row_transfer(symbol: str) -> Transfer:
    """Edits of one row, after any insertions: ``x`` must go; a capital stands for a truncated text."""
    best: Transfer = {(state, state): (DELETE, "D") for state in range(4)}
    if symbol != "x":
        more = TRUNCATED if symbol.isupper() else 0
        for state, then in SPOKEN.get(symbol.lower(), {}).items():
            offer(best, (state, then), more, "K")
        for state, then in NEXT.items():
            offer(best, (state, then), REROLE + more, "R")
    return chain(insertions(), best)


def numbered_rows(rows: DataFrame) -> DataFrame:
    """Rows with ``n``, their place in the conversation from 1, ``initial``, ``fault`` and whether a turn or an illegal pair begins there.

    All windows share one partitioning by conversation and spill to disk if one is very long.
    """
    within = Window.partitionBy("conv_id")
    ordered = within.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    words = F.btrim("text", F.lit(SPACES))
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    placed = rows.withColumns({
        "n": F.row_number().over(ordered), "initial": F.substring("role", 1, 1),
        "new_turn": F.col("turn").isNotNull() & ~F.lag("turn").over(ordered).eqNullSafe(F.col("turn")),
    }).withColumn("pair", F.concat(F.lag("initial").over(within.orderBy("n")), "initial"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("n")) > 1
    fault = (
        F.when(words == "", "blank").when(seen, "duplicate").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    return placed.withColumns({"fault": fault, "illegal": F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False))}).drop("pair")


def row_symbol() -> Column:
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)


def learn_grammar(sequences: DataFrame, turns: int = 8, at_once: int = 16) -> list[str]:
    """Pairs of symbols to replace, in order; the k-th pair's name is the k-th rule character.

    Each turn counts all adjacent pairs of the distinct ``symbols`` as replaced so far, and names the most
    frequent ones that have no symbol in common. It stops when no pair occurs twice. After eight
    turns a rule can stand for a whole part, so more would name nothing new.
    """
    pairs: list[str] = []
    for _ in range(turns):
        text = F.col("symbols")
        for k, pair in enumerate(pairs):
            text = F.replace(text, F.lit(pair), F.lit(chr(FIRST_RULE + k)))
        letters = F.filter(F.split("text", ""), lambda c: c != "")
        found = sequences.select(text.alias("text")).select(letters.alias("own")).select(
            F.explode(F.zip_with("own", F.slice("own", F.lit(2), F.size("own")), lambda a, b: F.concat(a, b))).alias("pair")
        )
        top = found.where("pair IS NOT NULL").groupBy("pair").count().where("count > 1").orderBy(F.desc("count"), "pair").limit(8 * at_once)
        used: set[str] = set()
        fresh = []
        for pair, _n in top.collect():
            if used.isdisjoint(pair) and len(fresh) < at_once:
                fresh.append(pair)
                used.update(pair)
        if not fresh:
            break
        pairs += fresh
    return pairs


def rule_transfers(pairs: list[str]) -> dict[str, Transfer]:
    """The transfer of each symbol and, from the bottom up, of each rule."""
    known = {symbol: row_transfer(symbol) for symbol in "xsuaoSUAO"}
    for k, (a, b) in enumerate(pairs):
        known[chr(FIRST_RULE + k)] = chain(known[a], known[b])
    return known


def solve(parts: DataFrame, pairs: list[str]) -> DataFrame:
    """``conv_id``, ``cost`` and ``audit`` from the ``symbols`` of each ``part``."""
    known = rule_transfers(pairs)
    end = insertions()

    def work_out(symbols: str) -> Transfer:
        for k, pair in enumerate(pairs):
            symbols = symbols.replace(pair, chr(FIRST_RULE + k))
        whole = known[symbols[0]]
        for symbol in symbols[1:]:
            whole = chain(whole, known[symbol])
        return whole

    def finish(so_far: Transfer) -> tuple[int, str]:
        best: dict = {}
        for (_, state), (cost, edits) in chain(so_far, end).items():
            if state in (NOTHING, ASSISTANT):
                offer(best, None, cost, edits)
        return best[None][0], flat(best[None][1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start: Transfer = {(NOTHING, NOTHING): (0, "")}
        through = lru_cache(maxsize=20_000)(work_out)
        now, so_far = None, None
        for batch in batches:
            done = []
            for conv_id, symbols in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "symbols")), strict=True):
                if so_far is not None and conv_id != now:
                    done.append((now, *finish(so_far)))
                    so_far = None
                now, so_far = conv_id, chain(so_far or start, through(symbols))
            yield result(done, batch.schema.field("conv_id").type)
            last_type = batch.schema.field("conv_id").type
        if so_far is not None:
            yield result([(now, *finish(so_far))], last_type)

    def result(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids, costs, audits = zip(*done, strict=True) if done else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, id_type), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["conv_id", "cost", "audit"]
        )

    ordered = parts.select("conv_id", "part", "symbols").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(run, f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, cost long, audit string")


def solve_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: counts of faults, and the cheapest repair.

    Columns: ``conv_id``; ``gaps``, the turns missing between the first and the last; ``blank``, ``duplicate``
    (role and text seen before) and ``truncated`` (no ending mark), where only a row's first fault counts;
    ``illegal``, adjacent rows whose roles cannot follow each other; ``cost``; and ``audit``, one letter for each edit in order:
    Keep, Rerole, Delete, Insert. Rows are taken by turn, null first, then by role and text. A null text is
    blank, a null role is unknown, and rows with a null ``conv_id`` are one conversation. Other columns are ignored.
    """
    part = F.floor((F.col("n") - 1) / PART).cast("long").alias("part")
    symbols = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", row_symbol().alias("s")))), lambda x: x["s"]), "")

    parts = materialize(numbered_rows(rows).groupBy("conv_id", part).agg(
        symbols.alias("symbols"), F.min("turn").alias("first"), F.max("turn").alias("last"), F.count_if("new_turn").alias("turns"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal"),
    ))
    counts = parts.groupBy("conv_id").agg(
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")),
    )
    solved = solve(parts, learn_grammar(parts.select("symbols").distinct())).withColumnRenamed("conv_id", "_id")
    return counts.join(solved, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")


def repaired_rows(rows: DataFrame, solved: DataFrame) -> DataFrame:
    """The rows of the repaired conversations: ``conv_id``, ``position`` from 0, ``edit``, ``role`` and ``text``."""

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, audit in enumerate(batch.column("audit").to_pylist()):
                for start in range(0, len(audit), 10_000) if audit else ():
                    yield part_edits(batch.column("conv_id").slice(k, 1), audit, start)

    def part_edits(conv_id: pa.Array, audit: str, start: int) -> pa.RecordBatch:
        # an odd number of rows means that a system row leads
        system = (len(audit) - audit.count("D")) % 2
        n = start - audit.count("I", 0, start)
        position = start - audit.count("D", 0, start)
        found = []
        for edit in audit[start : start + 10_000]:
            n += edit != "I"
            if edit != "D":
                found.append((None if edit == "I" else n, position, edit, "user" if (position - system) % 2 == 0 else "assistant"))
                position += 1
        columns = zip(*found, strict=True) if found else ((), (), (), ())
        types = (pa.int32(), pa.int64(), pa.string(), pa.string())
        ids = pa.concat_arrays([conv_id] * len(found)) if found else conv_id.slice(0, 0)
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, types)], ["_id", "_n", "position", "edit", "new_role"])

    id_type = solved.schema["conv_id"].dataType.simpleString()
    kept = solved.select("conv_id", "audit").mapInArrow(edits, f"_id {id_type}, _n int, position long, edit string, new_role string")
    own = numbered_rows(rows).select("conv_id", "n", "role", "text")
    joined = kept.join(own, F.col("_id").eqNullSafe(F.col("conv_id")) & (F.col("_n") == F.col("n")), "left")
    return joined.select(
        F.col("_id").alias("conv_id"), "position", "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines. Rows stream past in order, so a long conversation needs no more memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, id_type = None, None, None
        for batch in batches:
            done = []
            id_type = batch.schema.field("conv_id").type
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if digest is not None and conv_id == now:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield result(done, id_type)
        if digest is not None:
            yield result([(now, digest.hexdigest())], id_type)

    def result(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*done, strict=True) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])

    ordered = repaired.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each ``conv_id`` of ``conversations``, the counts, cost and edits of its repair, and a digest of the result.

    A conversation without rows has zeros, no edits and the digest of nothing, as has one whose rows all go.
    """
    solved = materialize(solve_conversations(rows))
    digests = conversation_digests(repaired_rows(rows, solved)).withColumnRenamed("conv_id", "_digest_id")
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    found = ids.join(solved, F.col("_id").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("_id").eqNullSafe(F.col("_digest_id")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        F.col("_id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
