"""The model sums to one, counts as a plain version does, and predicts held-out text better than its base."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pavelab.llm.katz import KatzModel, discounts


def texts(seed: int, n: int):
    rng = random.Random(seed)
    for _ in range(n):
        word, out = "w0", []
        for _ in range(rng.randrange(2, 80)):
            step = rng.choice([1, 1, 1, 2, 5]) if rng.random() < 0.9 else rng.randrange(4000)
            word = f"W{(int(word[1:]) * 3 + step) % (60 if rng.random() < 0.8 else 4000)}"
            out.append(word)
        yield " ".join(out)


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


class Plain:
    """The same model from plain dictionaries; None is the end of a text."""

    def __init__(self, train):
        self.n = Counter(w for t in train for w in words(t))
        self.pairs = Counter(pair for t in train for pair in zip(["start", *words(t)], words(t)))
        self.d_word, self.d_pair = (discounts(Counter(n.values())) for n in (self.n, self.pairs))
        total, kept = sum(self.n.values()), sum(self.cut(self.d_word, n) for n in self.n.values())
        total += kept >= total
        self.alone = {w: self.cut(self.d_word, n) / total for w, n in self.n.items()}
        self.unseen = 1 - kept / total
        self.after = {}
        for (u, v), n in self.pairs.items():
            self.after.setdefault(u, {})[v] = n

    @staticmethod
    def cut(d, n):
        return n * (d[n] if n < len(d) else 1)

    def p(self, u, v):
        seen = self.after.get(u, {})
        if not seen:
            return self.alone.get(v, self.unseen)
        total, kept = sum(seen.values()), sum(self.cut(self.d_pair, n) for n in seen.values())
        total += kept >= total
        if v in seen:
            return self.cut(self.d_pair, seen[v]) / total
        return (1 - kept / total) * self.alone.get(v, self.unseen) / (1 - sum(self.alone[w] for w in seen))


TRAIN = [*texts(1, 400), None, "", "A a\x1c É"]


@pytest.mark.parametrize(("train", "bits"), [(TRAIN, 5), (TRAIN, 9), (["a a b"] * 9, 3), ([], 9), ([None], 2)])
def test_scores_match_a_plain_model_that_sums_to_one(spark, train, bits):
    plain = Plain(train) if train else None
    if plain:
        for context in ["start", "never seen", "w7", "w11", "a"]:
            assert sum(plain.p(context, w) for w in [*plain.n, "never seen"]) == pytest.approx(1)
    docs = spark.createDataFrame([(t,) for t in train], "text string").repartition(3)
    model = KatzModel(docs, common_bits=bits)
    own = [*texts(2, 60), None, "", "never seen", "a a b b", *TRAIN[:20]]
    rows = model.score(spark.createDataFrame([(n, t, 0) for n, t in enumerate(own)], "doc_id long, text string, score int")).collect()
    assert len(rows) == len(own)
    for r in rows if plain else []:
        tokens = words(own[r.doc_id])
        before = ["start", *tokens]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(tokens), sum(w in plain.n for w in tokens), sum(plain.n.values()))
        assert r.score == pytest.approx(sum(math.log10(plain.p(u, w)) for u, w in zip(before, tokens)))
        base = sum(math.log10((plain.n[w] + 0.1) / (r.train_tokens + 0.1 * (len(plain.n) + 1))) for w in tokens)
        assert r.base_score == pytest.approx(base)


def test_held_out_texts_are_likelier_than_under_single_words(spark):
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts(3, 300))] + [(7, "w1 w2"), (None, None)], "doc_id long, text string")
    model = KatzModel(spark.createDataFrame([(t,) for t in TRAIN], "text string"), common_bits=9)
    rows = model.score(docs).collect()
    assert len(rows) == 302
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert model.score(docs.limit(0)).count() == 0


def test_pairs_of_rare_words_keep_their_counts(spark):
    train = ["a b", "c d"] * 20 + ["x " * 2000]
    model = KatzModel(spark.createDataFrame([(t,) for t in train], "text string"), common_bits=2)
    found = {r.doc_id: r.score for r in model.score(spark.createDataFrame([(1, "a b"), (2, "a d")], "doc_id long, text string")).collect()}
    assert found[1] > found[2] + 1


def test_pairs_take_few_bytes_until_they_are_scored(spark):
    train = [*texts(4, 3000)]
    model = KatzModel(spark.createDataFrame([(t,) for t in train], "text string").repartition(2))
    pairs = len({pair for t in train for pair in zip(["start", *words(t)], words(t))})
    assert sum(len(r.data) for r in model.table.collect()) < 8 * pairs
