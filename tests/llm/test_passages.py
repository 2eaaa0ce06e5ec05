"""Removed words equal those of a plain version that compares every window."""

from __future__ import annotations

import random
import re

import pytest

from pavelab.llm.passages import remove_repeated_passages


def plain(own: list[tuple], size: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in own]
    key = [float("inf") if doc_id is None else doc_id for doc_id, _ in own]
    first = {}
    for k, w in zip(key, words, strict=True):
        for n in range(len(w) - size + 1):
            run = tuple(w[n : n + size])
            first[run] = min(k, first.get(run, k))
    out = []
    for k, w in zip(key, words, strict=True):
        gone = {m for n in range(len(w) - size + 1) if first[tuple(w[n : n + size])] < k for m in range(n, n + size)}
        out.append((len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)))
    return out


def documents():
    rng = random.Random(2)
    shared = [[rng.choice("abcdefghij") for _ in range(rng.randrange(5, 60))] for _ in range(12)]
    own = [(0, None), (1, ""), (2, "short"), (3, "é\x85b \x1c c"), (None, " ".join(shared[0])), (4, "a " * 4000), (5, "\n a " * 30)]
    for n in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(shared)
            parts += passage[rng.randrange(4) :] if rng.random() < 0.6 else [rng.choice("klmnop") for _ in range(20)]
        own.append((rng.randrange(10, 100), " \n ".join(parts)))
    return [*own, *own[-5:]]


@pytest.mark.parametrize("size", [1, 6, 13])
def test_same_words_as_the_plain_version(spark, size):
    own = documents()
    docs = spark.createDataFrame([(*d, 7) for d in own], "doc_id long, text string, n_words int").repartition(3)
    rows = remove_repeated_passages(docs, window=size, separator=" ").collect()
    want = [(d[0], *p) for d, p in zip(own, plain(own, size), strict=True)]
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows), key=str) == sorted(want, key=str)


def test_layout_spans_and_other_columns(spark):
    passage = "one two three four five six"
    own = [(1, f"{passage} seven", "en"), (2, f"new\n\tline {passage}  end\n", None), (3, None, "de"), (4, " as is\n", "fr")]
    docs = spark.createDataFrame(own, "doc_id long, text string, `a.b` string")
    rows = {r.doc_id: r for r in remove_repeated_passages(docs, window=4).collect()}
    assert [rows[n].text for n in (1, 2, 3, 4)] == [own[0][1], "new\n\tline  end", None, " as is\n"]
    assert [tuple(s) for s in rows[2].repeated_spans] == [(2, 6, 1)]
    assert rows[2]["a.b"] is None and rows[1]["a.b"] == "en"
    assert remove_repeated_passages(docs.limit(0)).count() == 0
