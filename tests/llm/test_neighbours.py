"""Recall against all pairs, and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pavelab.llm.neighbours import search

SCHEMA = "id long, vector array<float>, rank int"


def test_recall_and_scores(spark):
    table = np.random.default_rng(1).normal(size=(900, 12)).astype(np.float32)
    docs = spark.createDataFrame([(n, row.tolist(), 0) for n, row in enumerate(table)], SCHEMA)
    rows = search(docs, F.col("id") % 20 == 0, k=10, shard_size=400).collect()
    products = table[::20].astype(float) @ table.astype(float).T
    products[np.arange(45), np.arange(0, 900, 20)] = -np.inf
    want = {20 * n: set(np.argsort(-row)[:10].tolist()) for n, row in enumerate(products)}
    assert len(rows) == 450
    assert np.mean([r.id in want[r.query_id] for r in rows]) > 0.95
    assert all(abs(r.score - products[r.query_id // 20, r.id]) < 1e-9 for r in rows)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 1.0]), (4, None), (5, [0.0, 0.0]),
            (6, [float("nan"), 1.0]), (7, [None, 1.0]), (None, [1.0, 1.0]), (20, [1.0]), (8, []), (9, [float("inf"), 1.0])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    found = search(docs, F.col("id") % 20 == 0, k=2).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.id, r.score) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert search(docs.limit(0), F.col("id") == 0).count() == 0
