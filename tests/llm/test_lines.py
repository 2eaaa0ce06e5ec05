"""Removed lines equal those of a plain version that compares all pairs."""

from __future__ import annotations

import random

import pytest

from pavelab.llm.lines import remove_repeated_lines


def tokens(line: str) -> set:
    words = line.split()
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}


def plain(own: list[tuple], threshold: float) -> dict[int, list[int]]:
    lines = [(doc_id, n, tokens(line)) for doc_id, text in own for n, line in enumerate((text or "").split("\n")) if line.strip()]
    lines.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    gone = {doc_id: [] for doc_id, _ in own}
    for k, (doc_id, n, found) in enumerate(lines):
        if any(len(found & other) >= threshold * len(found | other) - 1e-9 for _, _, other in lines[:k]):
            gone[doc_id].append(n)
    return gone


def documents() -> list[tuple]:
    rng = random.Random(3)
    base = [[rng.choice("abcdefghijklmnop") for _ in range(rng.choice([2, 6, 30, 45]))] for _ in range(25)]
    own = [(None, "a b\n\nc"), (0, None), (1, ""), (2, "\n \n"), (3, "x " * 3000)]
    for doc_id in range(10, 90):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2])):
                line[rng.randrange(len(line))] = rng.choice("qrstuv")
            lines.append(rng.choice(["", " "]) + rng.choice([" ", "\t "]).join(line))
        own.append((doc_id, "\n".join(lines)))
    return own


@pytest.mark.parametrize("threshold", [0.8, 0.95])
def test_same_lines_as_the_plain_version(spark, threshold):
    own = documents()
    docs = spark.createDataFrame([(*d, 1, "k") for d in own], "doc_id long, text string, n_lines int, `a.b` string").repartition(4)
    rows = remove_repeated_lines(docs, threshold).collect()
    want = plain(own, threshold)
    assert {r.doc_id: r.removed_lines for r in rows} == want
    texts = dict(own)
    for r in rows:
        kept = [line for n, line in enumerate((texts[r.doc_id] or "").split("\n")) if n not in want[r.doc_id]]
        assert r.text == (None if texts[r.doc_id] is None else "\n".join(kept))
        assert r["a.b"] == "k"


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c\nd"), (1, "a b c\nd"), (2, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in remove_repeated_lines(docs).collect()) == [(1, "a b c\nd"), (1, "a b c\nd"), (2, "")]
    assert remove_repeated_lines(docs.limit(0)).count() == 0
