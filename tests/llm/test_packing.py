"""Every token lies in exactly one piece, and sequences need no padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pavelab.llm.packing import ChunkTokenizer, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents():
    rng = random.Random(5)
    words = "The the Éa naïve co-op don't 12 1234 <|endoftext|> x́ ΣΑΣ foo_bar".split() + ["\n", "\t", " "]
    for n in range(300):
        size = rng.choice([0, 1, 30, 700, 1200 if n % 9 else 9000])
        yield (n // 2 if n % 7 else None, " ".join(rng.choice(words) for _ in range(size)) if n % 11 else None, "clash")


def test_chunks_encode_as_whole_texts():
    texts = [text or "" for _, text, _ in documents()]
    want = [code.ids for code in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]
    for most in (1_000_000, 4):
        tokenizer = ChunkTokenizer(PATH, most=most)
        for _ in range(2):
            ids, offsets = tokenizer.encode(pa.array(texts))
            assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want


def test_words_that_the_tokenizer_parts_leave_others_alone():
    words = ["\u0130stanbul", "D\u0130YARBAKIR", *(f"{a}{b}ound" for a in "bcdfghmprsw" for b in "aeiou")]
    want = [code.ids for code in Tokenizer.from_file(PATH).encode_batch(words, add_special_tokens=False)]
    ids, offsets = ChunkTokenizer(PATH).encode(pa.array(words))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want


@pytest.mark.parametrize("pool", [3_000, 1_000_000])
def test_pieces_cover_documents_and_fill_sequences(spark, pool):
    own = list(documents())
    docs = spark.createDataFrame(own, "doc_id long, text string, ids string").repartition(3)
    rows = pack_documents(docs, PATH, end_id=2, pool_tokens=pool, step_tokens=8192).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = sorted((tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for _, text, _ in own), key=str)

    pieces, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(int)
    for r in rows:
        assert r.length == len(r.ids) // 4 > 0
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length, r.sequence_tokens))
        steps[r.step_id] += r.length
    for own_rows in sequences.values():
        at = 0
        for offset, length, total in sorted(own_rows):
            assert offset == at
            at += length
        assert at == total <= 4096 and at & (at - 1) == 0
    assert max(steps.values()) <= 8192 and len(steps) < len(sequences)
    # ids repeat, so compare all tokens of an id
    total = defaultdict(int)
    for doc_id, text, _ in own:
        total[doc_id] += len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    assert {k: sum(r.length for r in v) for k, v in pieces.items()} == total
    single = [d for d in pieces if d is not None and sum(x[0] == d for x in own) == 1]
    assert single
    for doc_id in single:
        ids = b"".join(r.ids for r in sorted(pieces[doc_id], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() in want


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH, end_id=2).count() == 0
