"""A fitted tree is read in one go, whatever its size."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from pavelab.operators.models import assemble
from pavelab.operators.tree_search import FlatTree


def test_a_deep_tree_is_read_without_asking_for_each_node(spark, monkeypatch):
    rows = spark.range(3000).select(*[(F.xxhash64("id", F.lit(k)) % 1000 / 10).alias(c) for k, c in enumerate("aby")])
    packed = assemble(["a", "b"]).transform(rows)
    model = DecisionTreeRegressor(labelCol="y", maxDepth=12).fit(packed)
    calls, client = [], spark.sparkContext._gateway._gateway_client
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k))
    tree = FlatTree.of(model, spark)
    monkeypatch.undo()
    assert len(tree.feature) == model.numNodes > 1000
    assert len(calls) < model.numNodes
    found = model.transform(packed).select("a", "b", "prediction").collect()
    x = np.array(found, float)
    assert np.allclose(tree.predict(x[:, :2], 12, 0.0), x[:, 2])
