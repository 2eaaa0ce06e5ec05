"""Alignments equal those of a plain version that tokenizes each text whole."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from pavelab.llm.alignment import Fragment, TokenizerPair, align_documents, byte_ranges
from pavelab.llm.bpe import byte_letters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def plain(own: list[tuple]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = byte_letters()
    results, held = [], Counter()
    for doc_id, text in own:
        text = text or ""
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(n)) for n in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(n) else p.replace("▁", " ").encode() for n, p in zip(ids_b, b.id_to_piece(ids_b))]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            results.append((doc_id, 0, 0, "", []))
            continue
        ends = [np.cumsum([len(x) for x in own_bytes]).tolist() for own_bytes in (bytes_a, bytes_b)]
        groups, before = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            here = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((ids_a[before[0] : here[0]], ids_b[before[1] : here[1]]))
            before = here
        pairs = [(x, y) for group in groups for x in group[0] for y in group[1]]
        held.update(set(pairs))
        results.append((doc_id, len(ids_a), len(ids_b), ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups), pairs))
    top = Counter()
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    return sorted(
        (doc_id, n_a, n_b, groups.count("|"), len(pairs), sum(held[p] == top[p[0]] for p in pairs), sum(held[p] for p in pairs), groups)
        for doc_id, n_a, n_b, groups, pairs in results
    )


def documents() -> list[tuple]:
    rng = random.Random(5)
    words = "Straße naïve it's 12345 日本語 don't tokenization unbelievable <s> <|endoftext|> foo\nbar ===== \t x 🙂 A ﬁ".split(" ")
    texts = [
        None, "", " ", "  a", "a ", "end \n", "a▁b", "\x00", "<0x41>", "x" * 3000, "日本" * 900, "ab cd" * 700, "　 wide 　", "\r\n \r\n",
        "=" * 777, *(rng.choice([" ", "  ", " \n"]).join(rng.choices(words, k=rng.choice([3, 30, 400]))) for _ in range(60)),
    ]
    return [*enumerate(texts), (7, "again"), (20, texts[20]), (20, texts[20])]


@pytest.mark.parametrize("range_bytes", [50, 1 << 16])
def test_same_alignment_as_the_plain_version(spark, range_bytes):
    own = documents()
    docs = spark.createDataFrame([(*d, 1) for d in own], "doc_id long, text string, n_a int").repartition(3)
    found = align_documents(docs, *FILES, range_bytes=range_bytes, keep_groups=True).collect()
    assert sorted(map(tuple, found)) == plain(own)
    assert align_documents(docs.limit(0), *FILES).count() == 0


def test_joining_fragments_is_associative():
    tokenizers = TokenizerPair(*FILES)
    text = "unbelievable Straße tokenization 12345 naïveté ===== " * 4
    parts = []
    for words, start, end in byte_ranges(text, 16):
        a, ends_a, b, ends_b = tokenizers.encode(words)
        inside = [(start < ends) & (ends <= end) for ends in (ends_a, ends_b)]
        parts.append(Fragment.of(a[inside[0]], ends_a[inside[0]], b[inside[1]], ends_b[inside[1]]))
    assert any(p.last != ([], []) for p in parts)
    left = parts[0]
    for p in parts[1:]:
        left = left + p
    right = parts[-1]
    for p in reversed(parts[:-1]):
        right = p + right
    whole = Fragment.of(*tokenizers.encode(" " + text))
    assert [(f.first, ";".join(f.groups), f.last, f.pairs) for f in (left, right)] == [(whole.first, ";".join(whole.groups), whole.last, whole.pairs)] * 2
