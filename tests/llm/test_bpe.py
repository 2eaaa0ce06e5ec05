"""The automaton's tokens equal those of the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pavelab.llm.bpe import BytePairCoder, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def coder():
    return BytePairCoder(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def texts(rng: random.Random):
    letters = "aaabcdeehilnorstt'  \n\t.,!0123#-=ßéñ漢字 \x1c\x85 😀"
    yield from ["", " ", "\n\n  x", "a  b", " lead", "trail  ", "aaaaaaa", "the thethe", "x<|endoftext|> y <|endoftext|>"]
    yield "ab" * 3000 + " " * 500 + "=" * 700
    for n in range(1500):
        yield "".join(rng.choice(letters) for _ in range(rng.randrange(1, 90)))


def test_ids_and_text_match_the_library(coder, library):
    own = list(texts(random.Random(7)))
    want = [code.ids for code in library.encode_batch(own, add_special_tokens=False)]
    got = coder.encode(own)
    for text, ids, expected in zip(own, got, want, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert coder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_whole_vocabulary_and_long_words(coder, library):
    words = [label.decode() for label in coder.labels if label.isascii() and label.isalpha()]
    rng = random.Random(3)
    pairs = [a + b for a, b in zip(words[::3], rng.sample(words, len(words[::3])), strict=True)]
    want = [code.ids for code in library.encode_batch(pairs, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(pairs)] == want
    assert [coder.encode_long(w.encode()) for w in pairs[:500]] == want[:500]


def test_forgetting_keeps_results(library):
    coder = BytePairCoder(PATH, most=5)
    own = ["one two three", "four five six seven", "one two eight nine"]
    for text in own:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == want


def test_documents_with_nulls_repeats_and_other_columns(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (1, "a b", "y"), (None, "a b", None), (2, "", "z")], "doc_id long, text string, ids string"
    )
    rows = encode_documents(docs, PATH).select("doc_id", F.octet_length("ids"), "decoded").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 0, ""), (1, 8, "a b"), (2, 0, ""), (None, 8, "a b")]
    assert encode_documents(docs.limit(0), PATH).count() == 0
