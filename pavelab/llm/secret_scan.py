"""Find credentials in texts: by fixed patterns, and by character models for the rest.

Patterns catch assigned values, access keys and long hexadecimal strings. Other secrets
have no fixed form but look random. Two Markov models of characters, one of random strings
and one of ordinary identifiers, are counted from labelled samples; a string is a secret if
its log-likelihood ratio between them is high enough. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab.sources.storage import materialize

#: kinds of spans in the order in which spans with the same start are listed
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 12
# a shorter run of these never holds a longer one, so the least length can stand in the pattern
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: strings that the character models judge
STRING = "[A-Za-z0-9+/_=-]{16,}"
#: characters are told apart by their ASCII code; 0 stands for the beginning of a string
CODES = 128
BLOCK = 256
#: natural logarithm; a string this far on the random side is one ordinary string in 160,000 at most
LEAST_RATIO = 12.0


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often and wherever ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def running_totals(sizes: Column) -> Column:
    """For each entry of an array, the sum of the entries before it.

    Sums are taken by blocks, so the time stays near linear in texts with very many matches.
    ``sizes`` must be bound.
    """
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    count = F.floor(F.size(sizes) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count), lambda b: total(F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK))))
    firsts = bind(blocks, lambda own: F.transform(own, lambda _, b: total(F.slice(own, F.lit(1), b))))

    def before(n: Column, first: Column) -> Column:
        return first + total(F.slice(sizes, n - n % BLOCK + 1, n % BLOCK))

    return bind(firsts, lambda own: F.transform(sizes, lambda _, n: before(n, F.get(own, F.floor(n / BLOCK).cast("int")))))


def spans_of(text: Column, pattern: str, kind: str) -> Column:
    """All matches from left to right as structs ``start``, ``kind``, ``end`` (code points, end exclusive) and ``value``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else found
    # each part of the text between matches, with the match that follows it; none follows the last
    parts = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), value.alias("value")),
        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["found"]).alias("size"), x["value"].alias("value")),
    )

    def located(own: Column) -> Column:
        sizes = F.transform(own, lambda x: (x["gap"] + F.coalesce(x["size"], F.lit(0))).cast("long"))
        return F.zip_with(own, bind(sizes, running_totals), lambda x, at: F.struct(
            (at + x["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
            (at + x["gap"] + x["size"]).alias("end"), x["value"].alias("value"),
        ))

    matches = F.filter(bind(parts, located), lambda s: s["end"].isNotNull())
    return F.when(text.rlike(pattern), matches).otherwise(F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>"))


def scan_patterns(docs: DataFrame) -> DataFrame:
    """``docs`` with arrays of spans: ``assign``, ``access``, ``hex``, and ``strings`` outside all of them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.drop(*KINDS, "strings", "base").withColumns({
        "assign": F.filter(spans_of(text, ASSIGN, "assign"), lambda s: F.length(s["value"]) >= LEAST_VALUE),
        "access": spans_of(text, ACCESS, "access"),
        "hex": spans_of(text, HEX, "hex"),
        "strings": spans_of(text, STRING, "random"),
    }).withColumn("base", F.concat("assign", "access", "hex"))
    # most texts have no base span, and then nothing to compare
    apart = F.filter("strings", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.withColumn("strings", F.when(F.size("base") == 0, F.col("strings")).otherwise(apart)).drop("base")


def codes(string: Column) -> Column:
    """The ASCII codes of a string's characters, after a 0; other characters count as 127."""
    letters = F.filter(F.split(string, ""), lambda c: c != "")
    return F.concat(F.array(F.lit(0)), F.transform(letters, lambda c: F.least(F.ascii(c), F.lit(CODES - 1))))


def steps(string: Column) -> Column:
    """Each character with the one before it, as one number."""
    return bind(codes(string), lambda own: F.transform(
        F.slice(own, F.lit(2), F.size(own) - 1), lambda c, n: F.get(own, n) * CODES + c
    ))


@dataclass(frozen=True)
class StringModel:
    """For each step between characters, how much more likely it is in a random string (natural logarithm)."""

    ratios: tuple[float, ...]

    def score(self, string: Column) -> Column:
        """The log-likelihood ratio of a string; above 0 the random model explains it better."""
        # folded into one constant array when the query is planned
        table = F.split(F.lit(" ".join(f"{r:.4f}" for r in self.ratios)), " ").cast("array<double>")
        return F.aggregate(steps(string), F.lit(0.0), lambda total, step: total + F.get(table, step))


def train_string_model(samples: DataFrame, smoothing: float = 0.5) -> StringModel:
    """Count both models from ``samples`` with ``string`` and boolean ``random``.

    Rows with a null in either column are left out; repeated rows count again.
    Only the counts of steps reach the driver, at most 128 x 128 for each label.
    A label without samples gets a uniform model.
    """
    used = samples.where("string IS NOT NULL AND random IS NOT NULL").select("random", F.explode(steps(F.col("string"))).alias("step"))
    counts = np.zeros((2, CODES, CODES))
    for random, step, n in used.groupBy("random", "step").count().collect():
        counts[int(random), step // CODES, step % CODES] = n
    # an unseen step falls back to how often its second character occurs at all
    overall = counts.sum(axis=1, keepdims=True) + smoothing
    overall /= overall.sum(axis=2, keepdims=True)
    weight = smoothing * 64
    chances = (counts + weight * overall) / (counts.sum(axis=2, keepdims=True) + weight)
    return StringModel(tuple(np.log(chances[1] / chances[0]).ravel().tolist()))


def random_strings(spark: SparkSession, n: int) -> DataFrame:
    """``n`` random strings in the alphabets that keys are written in: base 64, capitals with digits, hexadecimal."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    forms = F.array(base64, F.substring(F.upper(F.regexp_replace(base64, "[+/]", "")), 1, 20), F.substring(digest, 1, 40))
    return spark.range(n).select(F.get(forms, (F.col("id") % 3).cast("int")).alias("string"), F.lit(True).alias("random"))


def labelled_samples(scanned: DataFrame, n_random: int = 30_000) -> DataFrame:
    """Samples from a corpus: strings that patterns found are random, all others ordinary; ``n_random`` drawn ones are added.

    Each string counts once, so a text with many copies does not outweigh the rest.
    """
    def labelled(spans: Column, random: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["value"].alias("string"), F.lit(random).alias("random")))

    found = F.concat(labelled(F.concat("access", "hex"), True), labelled(F.col("strings"), False))
    return scanned.select(F.inline(found)).distinct().union(random_strings(scanned.sparkSession, n_random))


def judge_strings(scanned: DataFrame, model: StringModel, least_ratio: float) -> DataFrame:
    """Turn ``strings`` into ``random``: those whose ratio is at least ``least_ratio``."""
    return scanned.withColumn("random", F.filter("strings", lambda s: model.score(s["value"]) >= least_ratio)).drop("strings")


def find_secrets(docs: DataFrame, model: StringModel, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with ``assign``, ``access``, ``hex`` and ``random``: arrays of spans ``start``, ``kind``, ``end``, ``value``.

    A ``random`` span is a string outside the others whose ratio is at least ``least_ratio``.
    A null text has no spans, like an empty one. Repeated rows get the same spans. Other columns
    pass through, save those with the names of the added ones.
    """
    return judge_strings(scan_patterns(docs), model, least_ratio)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document, with models trained on the corpus itself."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    # spans are far smaller than texts: find them once, for training and for judging
    scanned = materialize(scan_patterns(docs).drop("text"))
    found = judge_strings(scanned, train_string_model(labelled_samples(scanned)), LEAST_RATIO)
    base = F.concat("assign", "access", "hex")
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.concat(base, "random")).alias("spans"),
    )
