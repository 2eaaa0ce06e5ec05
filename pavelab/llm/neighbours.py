"""Approximate nearest neighbours by a graph that improves itself.

Distinct vectors are spread over shards of bounded size. In each shard, every vector
starts with random neighbours; then joins gather the neighbours of its neighbours, and
it keeps the nearest of all (NN-descent), until few change. Queries walk the graphs
greedily: from a few entries they go on to the neighbours of the best vectors so far.
Each block of queries meets each shard once, and the best results of all shards are
merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pavelab.sources.storage import materialize


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and not only zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(vectors: DataFrame, k: int, shard_size: int) -> DataFrame:
    """``shard``, ``node`` (from 0 in each shard), ``vector`` and the ``k + 1`` smallest ids that have it.

    No query needs more ids of one vector than that. Vectors of different lengths never share a shard.
    """
    first = Window.partitionBy("vector").orderBy("id")
    nodes = (
        vectors.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    nodes = materialize(nodes)
    sizes = nodes.groupBy(F.size("vector").alias("length")).agg(F.ceil(F.count("*") / shard_size).alias("shards"))
    shard = F.struct("length", F.pmod(F.xxhash64("vector"), F.col("shards")).alias("part"))
    placed = nodes.withColumn("length", F.size("vector")).join(F.broadcast(sizes), "length").select(
        F.hash(shard).cast("long").alias("shard"), F.col("length"), "vector", "ids")
    number = Window.partitionBy("shard", "length").orderBy("vector")
    return materialize(placed.withColumn("node", (F.row_number().over(number) - 1).cast("int")))


def nearest(own: np.ndarray, others: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Of each row of candidate numbers (-1: none), the ``k`` with the largest products with ``own``, padded with -1."""
    others = np.sort(others, axis=1)
    others[:, 1:][others[:, 1:] == others[:, :-1]] = -1
    products = np.einsum("nd,ncd->nc", own, vectors[others])
    products[others < 0] = -np.inf
    if others.shape[1] > k:
        best = np.argpartition(-products, k - 1, axis=1)[:, :k]
        others, products = np.take_along_axis(others, best, 1), np.take_along_axis(products, best, 1)
    return np.where(products > -np.inf, others, -1)


def neighbour_graph(nodes: DataFrame, k: int, turns: int, still: float) -> DataFrame:
    """``shard``, ``length``, ``node`` and its ``near`` nodes of the same shard.

    Ends after ``turns``, or once a turn changes less than the share ``still`` of all neighbours.
    """
    keys = ["shard", "length"]

    def improve(vectors: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        table = np.stack(vectors.sort_values("node")["vector"]).astype(np.float32)
        # the largest product is the smallest distance once all vectors are filled up to one length
        squares = (table**2).sum(axis=1)
        table = np.column_stack([table, np.sqrt(np.maximum(squares.max() - squares, 0))])
        n = len(table)
        old = {} if lists.empty else dict(zip(lists["node"], zip(lists["near"], lists["beyond"], strict=True), strict=True))
        rng, out, changed = np.random.default_rng(n), [], []
        for start in range(0, n, 256):
            rows = np.arange(start, min(start + 256, n))
            if old:
                found = [np.concatenate(old[r]) if r in old else np.zeros(0, int) for r in rows.tolist()]
                others = np.full((len(rows), max(map(len, found)) or 1), -1)
                for own, row in zip(found, others, strict=True):
                    row[: len(own)] = own
            else:
                others = rng.integers(0, n, (len(rows), 2 * k))
            others[others == rows[:, None]] = -1
            best = nearest(table[rows], others, table, k)
            out += [row[row >= 0].astype(np.int32) for row in best]
            changed += [len(set(own.tolist()) - set(old[r][0])) if r in old else len(own) for r, own in zip(rows.tolist(), out[start:], strict=True)]
        return pd.DataFrame({
            "shard": vectors["shard"].iloc[0], "length": vectors["length"].iloc[0],
            "node": np.arange(n, dtype=np.int32), "near": out, "changed": changed})

    schema = "shard long, length int, node int, near array<int>, changed long"
    nothing = nodes.sparkSession.createDataFrame([], "shard long, length int, node int, near array<int>, beyond array<int>")
    vectors = nodes.select(*keys, "node", "vector").groupBy(*keys)
    graph = materialize(vectors.cogroup(nothing.groupBy(*keys)).applyInPandas(improve, schema))
    for _ in range(turns):
        ahead = graph.select(*keys, "node", F.explode("near").alias("via"))
        back = ahead.select(*keys, F.col("via").alias("node"), F.col("node").alias("via"))
        around = ahead.union(back).distinct()
        # the neighbours, either way, of each node's own neighbours
        lists = around.groupBy(*keys, F.col("node").alias("via")).agg(F.collect_list("via").alias("around"))
        beyond = ahead.join(lists, [*keys, "via"]).groupBy(*keys, "node").agg(
            F.array_distinct(F.flatten(F.collect_list("around"))).alias("beyond"))
        joined = graph.drop("changed").join(beyond, [*keys, "node"])
        graph = materialize(vectors.cogroup(joined.groupBy(*keys)).applyInPandas(improve, schema))
        changed, total = graph.agg(F.sum("changed"), F.sum(F.size("near"))).first()
        if not total or changed < still * total:
            break
    return graph.drop("changed")


def walk(queries: np.ndarray, table: np.ndarray, near: np.ndarray, beam: int, entries: int) -> np.ndarray:
    """For each query, the ``beam`` best nodes that a greedy walk finds, best first, padded with -1.

    ``near`` lists the neighbours of each node, padded with -1. The walk ends when the
    neighbours of all nodes in the beam have been seen.
    """
    n, rows = len(table), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True  # where -1 points
    start = np.unique(np.linspace(0, n - 1, entries).astype(int))
    best = np.full((len(queries), beam), -1)
    value = np.full((len(queries), beam), -np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    live, fresh = rows[:, 0], np.broadcast_to(start, (len(queries), len(start)))
    while len(live):
        at = live[:, None]
        new = ~seen[at, fresh]
        seen[at, fresh] = True
        seen[:, n] = True
        products = np.where(new, np.einsum("qd,qcd->qc", queries[live], table[fresh]), -np.inf)
        all_nodes = np.concatenate([best[live], fresh], axis=1)
        all_values = np.concatenate([value[live], products], axis=1)
        all_done = np.concatenate([done[live], ~new], axis=1)
        order = np.argsort(-all_values, axis=1, kind="stable")[:, :beam]
        best[live], value[live], done[live] = (np.take_along_axis(x, order, 1) for x in (all_nodes, all_values, all_done))
        waiting = ~done[live]
        going = waiting.any(axis=1)
        live, waiting = live[going], waiting[going]
        # expand the four best at a time
        turn = np.argsort(~waiting, axis=1, kind="stable")[:, :4]
        at = live[:, None]
        expand = np.where(np.take_along_axis(waiting, turn, 1), best[at, turn], -1)
        done[at, turn] = True
        fresh = np.where(expand[:, :, None] >= 0, near[expand], -1).reshape(len(live), turn.shape[1] * near.shape[1])
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
    return np.where(value > -np.inf, best, -1)


def search(
    vectors: DataFrame, queries: Column, k: int = 20, shard_size: int = 16_384, degree: int = 24, turns: int = 8,
    still: float = 0.01, beam: int = 160, block_size: int = 16_384,
) -> DataFrame:
    """For each row of ``vectors`` (``id``, ``vector``) that ``queries`` picks, the ``k`` other rows with the largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, in double precision; ties go to the smaller id.
    Rows with a null id and vectors that are null, zero or hold a null or non-finite
    component take no part; nor do vectors of another length than the query's. Repeated rows count once.
    """
    vectors = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>"))
    vectors = materialize(vectors.where(usable(F.col("vector")) & F.col("id").isNotNull()).distinct())
    nodes = distinct_vectors(vectors, k, shard_size)
    graph = neighbour_graph(nodes, degree, turns, still)
    keys = ["shard", "length"]
    asked = vectors.where(queries)
    blocks = max(1, math.ceil(asked.count() / block_size))
    shards = nodes.select(*keys).distinct()
    placed = asked.select(
        F.col("id").alias("query_id"), F.col("vector").alias("query"), F.xxhash64("vector").alias("query_key"),
        F.size("vector").alias("length"),
        F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias("block"),
    ).join(F.broadcast(shards), "length")
    indexed = nodes.join(graph, [*keys, "node"]).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    indexed = indexed.withColumn("block", F.col("block").cast("long"))

    def find(index: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(own):
            index = index.sort_values("node")
            table, ids = np.stack(index["vector"]), index["ids"].tolist()
            size = max(map(len, index["near"]))
            ahead = np.full((len(index), 2 * size), -1)
            for row, near in zip(ahead, index["near"], strict=True):
                row[: len(near)] = near
            # as many links back as there is room for: the walk needs some way to every node
            room = (ahead >= 0).sum(axis=1)
            for node, near in enumerate(index["near"]):
                for other in near:
                    if room[other] < 2 * size:
                        ahead[other, room[other]] = node
                        room[other] += 1
            single = table.astype(np.float32)
            for start in range(0, len(own), 512):
                part = own.iloc[start : start + 512]
                queries = np.stack(part["query"])
                found = walk(queries.astype(np.float32), single, ahead, max(beam, 2 * k), 64)
                for query_id, key, query, near in zip(part["query_id"], part["query_key"], queries, found, strict=True):
                    near = near[near >= 0][: 2 * k]
                    scores = (table[near] * query).sum(axis=1)
                    rows = [
                        (-score, vec_id) for node, score in zip(near.tolist(), scores.tolist(), strict=True)
                        for vec_id in ids[node] if vec_id != query_id or not np.array_equal(table[node], query)
                    ]
                    out += [(query_id, key, vec_id, -score) for score, vec_id in sorted(rows)[:k]]
        return pd.DataFrame(out, columns=["query_id", "query_key", "id", "score"])

    found = indexed.groupBy(*keys, "block").cogroup(placed.groupBy(*keys, "block")).applyInPandas(
        find, "query_id long, query_key long, id long, score double"
    )
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = search(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), F.col("id") % 20 == 0, k=20)
    return found.withColumnRenamed("id", "vec_id")
