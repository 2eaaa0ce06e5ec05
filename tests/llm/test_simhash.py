"""Fingerprints and links equal those of a plain all-pairs version."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pavelab.llm.components import connected_components
from pavelab.llm.simhash import fingerprints, drop_near_duplicates, near_duplicates, near_links


def plain_print(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links: list[tuple[int, int]]) -> dict[int, int]:
    low = {n: n for link in links for n in link}
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_fingerprints():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one TWO", "É a b c", "a b c d", " a b\tc\x0bd e ", "x " * 70_000]
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 60))) for _ in range(50)]
    assert fingerprints(pa.array(texts), 4).tolist() == [plain_print(text) for text in texts]


@pytest.mark.parametrize("max_bits", [0, 3, 4])
def test_links_join_what_is_near(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            prints.add(x)
            for _ in range(rng.randrange(6)):
                x ^= 1 << rng.randrange(64)
    prints = sorted(prints)
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits).collect()
    got = [tuple(sorted(x % 2**64 for x in link)) for link in links]
    assert plain_components(got) == plain_components(near)


def test_components(spark):
    rng = random.Random(4)
    links = [(n, n + 1) for n in range(40)] + [(rng.randrange(50, 150), rng.randrange(50, 150)) for _ in range(60)]
    links += [(200, n) for n in range(201, 260)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = plain_components(links)
    assert got == {n: low for n, low in want.items() if n != low}


def test_documents_with_nulls_repeats_and_other_columns(spark):
    text = " ".join(f"w{n}" for n in range(400))
    own = [(5, text), (3, text.upper()), (9, text.replace("w7 ", "x ")), (4, None), (8, ""), (8, ""), (None, text), (1, "else")]
    docs = spark.createDataFrame([(*row, 0) for row in own], "doc_id long, text string, component long")
    rows = near_duplicates(docs).select("doc_id", F.col("fingerprint"), "component_id").collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [
        (0, 3), (1, 1), (3, 3), (4, 4), (5, 3), (8, 4), (8, 4), (9, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0
    kept = drop_near_duplicates(docs)
    assert sorted((r.doc_id, r.component) for r in kept.collect()) == [(1, 0), (3, 0), (4, 0)]
    assert kept.columns == docs.columns
