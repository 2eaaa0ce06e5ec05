"""Drop texts that stand out among those of their language and source.

Each text gets counts of words, symbols, repeated lines and repeated runs of
words. Quantile sketches of the resulting ratios are kept per language and
source; they merge, so small groups fall back to their whole language and then to
all texts. The limits follow from the quartiles, and the texts are joined with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pavelab.sources.storage import materialize

SPACE = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5
#: ratio: the spread that any group is granted, so that uniform groups accept small differences
RATIOS = {"word_length": 1.0, "symbol_share": 0.1, "repeat_share": 0.05, "dup_line_share": 0.15}
#: ratios that can also be too small
TWO_SIDED = ("word_length",)


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the counts of each whole ``text``; null and blank texts count zero."""
    i = F.col
    base = docs.select(
        *keep,
        F.coalesce(i("text").cast("string"), F.lit("")).alias("_text"),
    ).select("*", F.btrim("_text", F.lit(SPACES)).alias("_trim"))
    split = base.select(
        *keep,
        F.when(i("_trim") == "", F.array().cast("array<string>")).otherwise(F.split("_trim", f"[{SPACE}]+")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        (F.length("_text") - F.length(F.regexp_replace("_text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
    )

    def run(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *(F.get("_words", at + k) for k in range(1, WINDOW)))

    runs = split.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform("_words", run), 1, F.greatest(F.size("_words") - WINDOW + 1, F.lit(0))).alias("_runs"),
    )
    # most texts repeat no run, so only the others are sorted
    ordered = runs.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_runs")) < F.size("_runs"),
            F.sort_array(F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.alias("at")))),
        ),
    ).drop("_runs")

    def again(entry: Column, at: Column) -> Column:
        near = [F.get("_sorted", at + step)["run"].eqNullSafe(entry["run"]) for step in (-1, 1)]
        return F.when(near[0] | near[1], entry["at"])

    places = ordered.withColumn("_at", F.sort_array(F.array_compact(F.transform("_sorted", again)))).drop("_sorted")
    covered = F.aggregate(
        F.transform("_at", lambda at, n: F.least(F.coalesce(F.get("_at", n + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"),
        lambda total, words: total + words,
    )
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_at")


def ratios(counts: DataFrame) -> DataFrame:
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    return counts.withColumns({
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.when(F.col("n_lines") > 0, F.col("n_lines")),
    })


def adaptive_limits(measured: DataFrame, least_texts: int, fences: float) -> DataFrame:
    """For each ``lang`` and ``source``, a lower and an upper limit of each ratio.

    Limits lie ``fences`` times the spread between the quartiles outside them. A group
    of fewer than ``least_texts`` texts with words takes its language's sketches, or those of all texts. Where no text
    has words, there are no limits.
    """
    groups = measured.groupBy("lang", "source").agg(
        F.count_if(F.col("n_words") > 0).alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS)
    )
    groups = materialize(groups)

    def merged(keys: list[str], name: str) -> DataFrame:
        return groups.groupBy(*keys).agg(
            F.sum("n").alias(f"n_{name}"), *(F.kll_merge_agg_double(r).alias(f"{r}_{name}") for r in RATIOS)
        )

    by_language = merged(["lang"], "lang").withColumnRenamed("lang", "_lang")
    levels = groups.join(by_language, F.col("lang").eqNullSafe(F.col("_lang"))).join(merged([], "all"))
    limits = {}
    for r, spread in RATIOS.items():
        sketch = (
            F.when(F.col("n") >= least_texts, F.col(r))
            .when(F.col("n_lang") >= least_texts, F.col(f"{r}_lang"))
            .otherwise(F.col(f"{r}_all"))
        )
        # an empty sketch has no quantiles
        low, high = (F.when(F.col("n_all") > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q))) for q in (0.25, 0.75))
        reach = fences * F.greatest(high - low, F.lit(spread))
        limits[f"{r}_max"] = high + reach
        if r in TWO_SIDED:
            limits[f"{r}_min"] = low - reach
    return levels.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(c.alias(n) for n, c in limits.items()))


def judge_quality(docs: DataFrame, least_texts: int = 100, fences: float = 3.0) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang``, ``source``, the counts, the ratios and ``within_limits``.

    A null language or source is a group of its own. A text without words has no
    ratios and is within limits. Repeated rows are judged and counted like others;
    further columns are ignored.
    """
    measured = materialize(ratios(text_counts(docs, ["doc_id", "lang", "source"])))
    limits = adaptive_limits(measured, least_texts, fences)
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = F.lit(True)
    for r in RATIOS:
        within &= F.coalesce(F.col(r) <= F.col(f"{r}_max"), F.lit(True))
        if r in TWO_SIDED:
            within &= F.coalesce(F.col(r) >= F.col(f"{r}_min"), F.lit(True))
    return measured.join(limits, same_group).select(*measured.columns, within.alias("within_limits"))


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: very short or repetitive texts fail outright, the rest by their group's limits."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("within_limits")).alias("kept"),
    )
