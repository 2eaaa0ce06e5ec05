"""Remove lines that are nearly the same as an earlier line of any document.

An exact set-similarity join. A line's tokens are its runs of five words, and
two lines match if the Jaccard similarity of their token sets reaches a threshold.
Lines with the same words are one class. Of each class, only the rarest tokens
are joined, so many that two matching lines must share one of them; lengths and
positions rule out most pairs, and the rest are verified on all tokens.

A line is first compared with the earliest line under each of its tokens. That
settles most edited copies of one line; only what is left meets every earlier line
under its tokens.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pavelab.sources.storage import materialize

#: white space besides the space and the end of a line
CONTROLS = "\t\x0b\x0c\r"
RUN = 5
#: token counts are kept for so many hashes, which bounds what tasks receive
COUNTERS = 1 << 16


def document_lines(docs: DataFrame) -> DataFrame:
    """Lines that hold a word: ``place`` (document key and line number from 0), ``words`` joined by one space, and class."""
    rare = reduce(or_, (F.contains("text", F.lit(c)) for c in CONTROLS))
    text = F.when(rare, F.translate("text", CONTROLS, " " * len(CONTROLS))).otherwise(F.col("text"))
    lines = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line_no", "line")
    )
    single = F.array_join(F.array_remove(F.split("line", " "), ""), " ")
    words = F.when(F.contains("line", F.lit("  ")), single).otherwise(F.trim("line"))
    lines = lines.select(F.struct("doc_id", "text_hash", "line_no").alias("place"), words.alias("words")).where("words != ''")
    return lines.select("*", F.xxhash64("words").alias("class_a"), F.xxhash64(F.lit(1), "words").alias("class_b"))


def with_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """``place``, the columns ``keep`` and ``tokens``: hashes of the distinct runs of five words; a shorter line is one run."""

    def run(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *(F.get("words", at + k) for k in range(1, RUN)))

    runs = F.slice(F.transform("words", run), 1, F.greatest(F.size("words") - RUN + 1, F.lit(1)))
    # split in a step of its own: a lambda would split again for each word
    return lines.select("place", *keep, F.split("words", " ").alias("words")).select("place", *keep, F.array_distinct(runs).alias("tokens"))


def small(table: DataFrame, most: int = 500_000) -> DataFrame:
    """Store a table of short rows, and mark it for broadcast if it has at most ``most`` of them."""
    table = materialize(table)
    return F.broadcast(table) if table.count() <= most else table


def rarest_tokens(lines: DataFrame, threshold: float) -> DataFrame:
    """Rows ``token``, ``place``, ``size``, ``at`` for the rarest tokens of each class, at its first line; ``at`` counts from 0.

    Each line's rarest tokens are picked before classes are formed, so whole lines are never exchanged.
    """
    # the outer form: a plain explode would test each array first, and so build it twice
    counted = (
        with_tokens(lines).select(F.explode_outer("tokens").alias("token"))
        .groupBy(F.pmod("token", F.lit(COUNTERS)).cast("int").alias("counter")).count()
    )
    counts = [0] * COUNTERS
    for counter, n in counted.collect():
        counts[counter] = n
    rarity = lines.sparkSession.createDataFrame([(counts,)], "counts array<long>").scalar()
    ordered = with_tokens(lines, "class_a", "class_b").withColumn("counts", rarity).select(
        "class_a", "class_b", "place", F.size("tokens").alias("size"),
        F.sort_array(F.transform("tokens", lambda t: F.struct(
            F.get("counts", F.pmod(t, F.lit(COUNTERS)).cast("int")).alias("n"), t.alias("token")))).alias("tokens"),
    )
    prefix = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1
    rarest = F.transform(F.slice("tokens", 1, prefix.cast("int")), lambda t: t["token"]).alias("rarest")
    classes = ordered.select("class_a", "class_b", "place", "size", rarest).groupBy("class_a", "class_b").agg(
        F.min(F.struct("place", "size", "rarest")).alias("line")
    )
    return classes.select("line.*").select("place", "size", F.posexplode_outer("rarest").alias("at", "token"))


def may_match(a: str, b: str, threshold: float) -> Column:
    """Whether two lines, given as structs, can match if this token is the first that they share.

    All that they share then lies from here on in both. A pair that matches passes at its first shared token.
    """
    sizes, places = ([F.col(f"{side}.{c}") for side in (a, b)] for c in ("size", "at"))
    least = F.ceil((sizes[0] + sizes[1]) * (threshold / (1 + threshold)) - 1e-9)
    most = F.least(sizes[0] - places[0], sizes[1] - places[1])
    return (F.least(*sizes) >= F.greatest(*sizes) * threshold - 1e-9) & (most >= least)


def lines_with_earlier_match(lines: DataFrame, threshold: float) -> DataFrame:
    """``place`` of each class, at its first line, that matches a class with an earlier first line."""
    same = Window.partitionBy("token")
    own = F.struct("place", "size", "at")
    shared = materialize(
        rarest_tokens(lines, threshold).select("token", own.alias("own"))
        .withColumn("head", F.min("own").over(same)).withColumn("lines", F.count("*").over(same))
        .where("lines > 1").drop("lines"), packed=True
    )
    wanted = small(shared.select("own.place").distinct())
    sets = materialize(with_tokens(lines.join(wanted, "place", "left_semi")).dropDuplicates(["place"]), packed=True)

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct()
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("place").alias(side), F.col("tokens").alias(f"tokens_{side}")), side)
        both = F.size(F.array_intersect("tokens_a", "tokens_b"))
        return pairs.where(both >= (F.size("tokens_a") + F.size("tokens_b") - both) * threshold - 1e-9).select(F.col("b").alias("place")).distinct()

    later = shared.where("head.place < own.place")
    settled = small(verified(later.where(may_match("head", "own", threshold)).select(F.col("head.place").alias("a"), F.col("own.place").alias("b"))))
    left = later.join(settled, F.col("own.place") == settled["place"], "left_anti")
    others = shared.select("token", F.col("own").alias("other")).where("other.place != head.place")
    pairs = left.join(others, "token").where("other.place < own.place").where(may_match("other", "own", threshold))
    return settled.union(verified(pairs.select(F.col("other.place").alias("a"), F.col("own.place").alias("b"))))


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Lines to remove: ``doc_id``, ``text_hash``, ``line_no``."""
    lines = document_lines(docs)
    matched = lines_with_earlier_match(lines, threshold).withColumn("matched", F.lit(True))
    firsts = lines.groupBy("class_a", "class_b").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    judged = firsts.join(matched, F.col("first") == F.col("place"), "left").where("copies > 1 or matched")
    found = lines.select("place", "class_a", "class_b").join(small(judged.drop("place", "copies")), ["class_a", "class_b"])
    return found.where(F.col("matched").isNotNull() | (F.col("place") != F.col("first"))).select("place.*")


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with the lines cut from ``text`` that match an earlier one, and ``n_lines`` and ``removed_lines`` added.

    Lines are ordered by ``doc_id`` (null first) and place. A line goes if any earlier
    line matches it, whether that one stays or not. Blank lines stay. A null text
    stays null and has no lines. Rows that repeat both id and text keep the same lines.
    ``removed_lines`` numbers lines from 0. Other columns pass through, save those
    with the names of the added ones.
    """
    docs = docs.drop("n_lines", "removed_lines")
    gone = repeated_lines(docs, threshold).distinct().groupBy("doc_id", "text_hash").agg(F.collect_list("line_no").alias("_gone"))
    gone = gone.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    joined = docs.join(small(gone), F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    # split once, not once for each line that stays
    kept = F.array_join(F.get(F.transform(F.array(lines), lambda own: F.transform(left, lambda n: F.get(own, n))), 0), "\n")
    return joined.select(
        *[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.sort_array("_gone"), F.array().cast("array<int>")).alias("removed_lines"),
    )


def corpus_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents the lines that nearly repeat an earlier line."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
