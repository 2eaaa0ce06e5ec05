"""Held-out accuracy on texts of made-up languages, and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pavelab.llm.language import SIZES, gram_counts, train_language_model

# invented syllables for four invented languages
SYLLABLES = {"aa": "ka to mi re su", "bb": "schu ün grö ert ich", "cc": "que ñar ón los ezt", "dd": "дом ить ка про ая"}


def text(rng: random.Random, lang: str) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(3, 60)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(text(rng, lang), lang) for lang in SYLLABLES for _ in range(120)]
    rows += [(text(rng, "aa"), "bb"), (None, "aa"), ("", "ee"), ("12 ##", "ee"), (text(rng, "aa"), None)]
    return train_language_model(spark.createDataFrame(rows, "text string, lang string"), sample=80)


def test_held_out_accuracy(spark, model):
    rng = random.Random(2)
    rows = [(n, text(rng, lang), lang, "x") for n, lang in enumerate([*SYLLABLES] * 60)]
    found = model.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert sum(r.rejected for r in found) <= 2
    assert all(0 <= r.score <= 1 for r in found)


def test_equals_a_plain_search_for_the_nearest_centroid(spark, model):
    rng = random.Random(5)
    own = [text(rng, lang) for lang in [*SYLLABLES] * 5]
    found = {r.n: r for r in model.identify(spark.createDataFrame([*enumerate(own)], "n int, text string")).collect()}
    for n, one in enumerate(own):
        weights = [math.log(1 + count) * idf for count, idf in zip(gram_counts(one).tolist(), model.idf.tolist())]
        length = math.sqrt(sum(w * w for w in weights))
        cosines = [sum(w * c for w, c in zip(weights, centre)) / length for centre in model.centroids.tolist()]
        best = max(range(len(cosines)), key=cosines.__getitem__)
        size = sum(sum(w > 0 for w in weights) >= least for least in SIZES)
        assert (found[n].lang_pred, found[n].rejected) == (model.languages[best], cosines[best] < model.least[best, size])
        assert found[n].score == pytest.approx(cosines[best], abs=1e-5)


def test_languages_of_mostly_copies_are_learned(spark):
    rng = random.Random(6)
    rows = [(text(rng, lang) + " " + text(rng, lang), lang) for lang in SYLLABLES]
    copies = spark.createDataFrame(rows, "text string, lang string").crossJoin(spark.range(3000)).drop("id")
    learned = train_language_model(copies, sample=50)
    assert sorted({*learned.languages}) == [*SYLLABLES]
    assert [(r.lang_pred, r.rejected) for r in learned.identify(copies.distinct()).orderBy("lang").collect()] == [(lang, False) for lang in SYLLABLES]


def test_long_texts_in_unlearned_languages_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    learned = train_language_model(docs)
    rng = random.Random(3)
    # sentences written for this test
    foreign = [
        "Il governo ha annunciato ieri che le nuove misure entreranno in vigore dal prossimo mese, mentre le opposizioni chiedono "
        "di discutere ancora la legge in parlamento. Molti cittadini sono preoccupati per i prezzi e per la mancanza di lavoro.",
        "De regering heeft gisteren aangekondigd dat de nieuwe maatregelen volgende maand van kracht worden, terwijl de oppositie "
        "eerst nog over de wet wil praten. Veel burgers maken zich zorgen over de prijzen en het gebrek aan werk in het zuiden.",
        "Hallitus ilmoitti eilen, että uudet toimenpiteet tulevat voimaan ensi kuussa, kun taas oppositio haluaa keskustella laista "
        "vielä eduskunnassa. Monet kansalaiset ovat huolissaan hintojen noususta ja työpaikkojen puutteesta maan eteläosissa.",
        " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(200)),
    ]
    found = learned.identify(spark.createDataFrame([(t,) for t in foreign], "text string")).collect()
    assert [r.rejected for r in found] == [True] * 4
    labelled = learned.identify(docs.where("lang is not null and length(text) > 300")).collect()
    assert np.mean([r.rejected for r in labelled]) < 0.01


def test_odd_rows(spark, model):
    rows = [(1, None), (1, None), (2, ""), (3, "123 !?"), (4, "ka"), (5, "tomi " * 50_000), (None, "Ϟϟ ѬѬ ქართ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in model.identify(docs).collect()}
    assert [found[n].lang_pred for n in (1, 2, 3, 4, 5)] == ["und", "und", "und", "aa", "aa"]
    assert [found[n].rejected for n in (1, 2, 3, 5, None)] == [True, True, True, False, True]
    assert model.identify(docs.limit(0)).count() == 0


def test_no_training_texts(spark):
    empty = train_language_model(spark.createDataFrame([], "text string, lang string"))
    row = empty.identify(spark.createDataFrame([(1, "ka to")], "doc_id long, text string")).first()
    assert (row.lang_pred, row.rejected, row.score) == ("und", True, 0.0)


def test_runs_of_letters_ignore_case_digits_and_gaps():
    assert (gram_counts("Ab, 12 c") == gram_counts("ab c")).all()
    assert gram_counts("ab c").sum() == 3 + 3 + 3  # letters, pairs that end in one, triples around one
