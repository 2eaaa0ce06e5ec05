"""Counts equal those of a plain version, and limits follow each group."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pavelab.llm.quality import judge_quality, text_counts


def plain(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    found = Counter(runs)
    repeated = {m for n, run in enumerate(runs) if found[run] > 1 for m in range(n, n + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts(spark):
    rng = random.Random(1)
    own = [None, "", " \n\t", "one", "é ## a|b\x0bc \n \none", "a " * 30_000, "\x1cx\x85 y", "a b c d e a b c d e", "x\nx\n x\ny\nx"]
    own += [" ".join(rng.choice(["ab", "c", "d#\n", "*"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(own)], "doc_id long, text string, n_words int")
    rows = text_counts(docs, ["doc_id"]).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r.doc_id: tuple(r[c] for c in names) for r in rows} == {n: plain(t) for n, t in enumerate(own)}


def test_limits_follow_the_group(spark):
    rng = random.Random(2)

    def text(size: int) -> str:
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(size - 1, size + 2))) for _ in range(60))

    rows = [(n, text(4), "en", "news") for n in range(150)] + [(n, text(15), "en", "chem") for n in range(150, 300)]
    rows += [(900, text(15), "en", "news"), (901, text(4) + " #" * 60, "en", "chem"), (902, text(4), "en", "rare")]
    rows += [(903, None, None, None), (904, text(4), None, "news"), (904, text(4), None, "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = judge_quality(docs)
    assert judged.count() == len(rows)
    assert {r.doc_id for r in judged.where(~F.col("within_limits")).collect()} == {900, 901}
    assert judge_quality(docs.limit(0)).count() == 0


def test_each_limit_can_reject_alone(spark):
    rng = random.Random(4)

    def words(n: int, size: int = 6) -> list[str]:
        return ["".join(rng.choice("abcdefghijklmnop") for _ in range(size)) for _ in range(n)]

    run = words(5)
    odd = {
        900: " ".join(words(60, 12)), 901: " ".join(words(60, 1)), 902: " ".join(w + "#" * (n % 2) for n, w in enumerate(words(60, 5))),
        903: " ".join(run + words(50) + run), 904: "\n".join(line for _ in range(30) for line in ("same", " ".join(words(6)))),
    }
    rows = [(n, " ".join(words(60)), "en", "news") for n in range(150)] + [(n, t, "en", "news") for n, t in odd.items()]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).cache()
    assert {r.doc_id for r in judged.where(~F.col("within_limits")).collect()} == set(odd)


def test_groups_without_words(spark):
    empty = [(n, ["", None, " \n"][n % 3], "en", "blank") for n in range(120)]
    texts = [(n, f"some words of text {n}", "en", "news") for n in range(200, 205)]
    for rows in (empty, empty + texts):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        assert judge_quality(docs).where("within_limits").count() == len(rows)
