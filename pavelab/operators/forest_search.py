"""Cross-validate random forests without building a model of any.

A forest's error needs only what its trees predict for the rows of the fold that was left out. So the rows
of each tree are sent to where its nodes grow, the left-out rows among them, and these leave with their predictions.
No task holds more than ``GROUP_ROWS`` rows of a tree: larger nodes are split first, from sums that all tasks
add up. Only these few splits, and the errors, reach the driver.

Trees of a forest are independent draws and grow from the root. So one forest answers all smaller numbers
of trees, by its first ones, and all smaller depths, by the tops of its trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavelab.operators.tree_search import shared_fits

#: rows of one tree that a task grows on its own
GROUP_ROWS = 100_000
#: values between which a feature can be cut
N_BINS = 32

TRIED = {"all": lambda n: n, "onethird": lambda n: math.ceil(n / 3), "sqrt": lambda n: math.ceil(math.sqrt(n))}


def cut_points(rows: DataFrame, features: Sequence[str], fold_col: str, folds: Sequence[int]) -> list[list[np.ndarray]]:
    """For each fold, where the other folds' values of each feature can be cut: between all values if few, else at quantiles."""

    def some_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one value more than there are bins shows that there are too many
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            fold, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for k in np.unique(fold):
                for j, column in enumerate(columns):
                    seen = found.get((k, j), column[:0])
                    if len(seen) <= N_BINS:
                        found[k, j] = np.union1d(seen, column[fold == k])[: N_BINS + 1]
        for (k, j), values in found.items():
            yield pa.RecordBatch.from_pydict({"fold": [int(k)], "feature": [j], "values": [values]})

    numbers = rows.select(F.col(fold_col).cast("long").alias("fold"), *[F.col(c).cast("double") for c in features])
    few = numbers.mapInArrow(some_values, "fold long, feature long, values array<double>").select(
        "fold", "feature", F.explode("values").alias("value")
    ).groupBy("fold", "feature").agg(F.slice(F.sort_array(F.collect_set("value")), 1, N_BINS + 1)).collect()
    others = F.explode(F.array_remove(F.array(*[F.lit(k).cast("long") for k in folds]), F.col("fold")))
    shares = [i / N_BINS for i in range(1, N_BINS)]
    quantiles = {
        k: found for k, *found in numbers.withColumn("left_out", others).groupBy("left_out").agg(
            *[F.percentile_approx(c, shares, 10_000) for c in features]
        ).collect()
    }

    def cuts(k: int, j: int) -> np.ndarray:
        values = np.unique(np.concatenate([[], *[v for fold, feature, v in few if fold != k and feature == j]]))
        return (values[1:] + values[:-1]) / 2 if len(values) <= N_BINS else np.unique(quantiles[k][j])

    return [[cuts(k, j) for j in range(len(features))] for k in folds]


def best_splits(counts: np.ndarray, sums: np.ndarray, min_rows: int) -> tuple[np.ndarray, ...]:
    """The split of each node that lowers the squared error most, from sums by node, tried feature and bin.

    Returns whether there is one, the feature's place among those tried, the last bin on the left, and the rows and means of both sides.
    """
    left_n, left_sum = counts.cumsum(-1), sums.cumsum(-1)
    n, total = left_n[:, :1, -1:], left_sum[:, :1, -1:]
    left_n, left_sum = left_n[..., :-1], left_sum[..., :-1]
    right_n, right_sum = n - left_n, total - left_sum
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_sum**2 / left_n + right_sum**2 / right_n - total**2 / n
        left_mean, right_mean = left_sum / left_n, right_sum / right_n
    gain[(left_n < min_rows) | (right_n < min_rows)] = -np.inf
    nodes = np.arange(len(gain))
    tried, cut = np.divmod(gain.reshape(len(gain), -1).argmax(1), gain.shape[2])
    at = nodes, tried, cut
    # what rounding leaves of a node with equal targets is no gain
    found = gain[at] > 1e-12 * (total**2 / n)[:, 0, 0]
    return found, tried, cut, left_n[at], right_n[at], left_mean[at], right_mean[at]


def bin_sums(x: np.ndarray, w: np.ndarray, y: np.ndarray, rows: np.ndarray, node: np.ndarray, tried: np.ndarray) -> np.ndarray:
    """Number and target sum of ``rows`` by their node, tried feature and bin."""
    n_nodes, k = tried.shape
    found = np.empty((2, n_nodes, k, N_BINS))
    w = w[rows].astype(float)
    wy, start, bins = w * y[rows], rows * x.shape[1], x.ravel()
    for j in range(k):
        cells = node * N_BINS + bins[start + tried[node, j]]
        for sums, values in zip(found, (w, wy)):
            sums[:, j] = np.bincount(cells, values, n_nodes * N_BINS).reshape(n_nodes, N_BINS)
    return found


def grow(
    x: np.ndarray, w: np.ndarray, y: np.ndarray, left_out: np.ndarray, levels: Sequence[int], n_tried: int, min_rows: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Grow a node from its rows, and predict the ``left_out`` rows after each number of further ``levels``."""
    found, guess = {}, np.full(len(left_out), (w @ y) / w.sum() if len(y) else np.nan)
    # rows in nodes that may still be split, and the numbers of these nodes
    learning, node = np.arange(len(y)), np.zeros(len(y), np.int64)
    moving, reached, n_nodes = np.arange(len(left_out)), np.zeros(len(left_out), np.int64), 1
    for level in range(max(levels) + 1):
        if level in levels:
            found[level] = guess.copy()
        if level == max(levels) or not len(learning) or not len(moving):
            break
        tried = rng.random((n_nodes, x.shape[1])).argsort(1)[:, :n_tried]
        split, place, cut, *sides = best_splits(*bin_sums(x, w, y, learning, node, tried), min_rows)
        feature = tried[np.arange(n_nodes), place]
        rows, means = np.stack(sides[:2], 1).ravel(), np.stack(sides[2:], 1).ravel()
        # children that are too small to split again are done
        is_open = np.repeat(split, 2) & (rows >= 2 * min_rows)
        number = np.cumsum(is_open) - 1

        below = 2 * reached + (left_out[moving, feature[reached]] > cut[reached])
        parted = split[reached]
        guess[moving[parted]] = means[below[parted]]
        goes_on = is_open[below]
        moving, reached = moving[goes_on], number[below[goes_on]]
        below = 2 * node + (x[learning, feature[node]] > cut[node])
        goes_on = is_open[below]
        learning, node, n_nodes = learning[goes_on], number[below[goes_on]], int(is_open.sum())
    return [found.get(level, guess).copy() for level in levels]


@dataclass(frozen=True)
class Block:
    """Some rows as arrays, the same ones in each pass."""

    number: int
    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch], n_features: int) -> Iterator[Block]:
        for batch in batches:
            for r in batch.to_pylist():
                yield cls(r["block"], np.frombuffer(r["x"]).reshape(-1, n_features), np.frombuffer(r["y"]), np.frombuffer(r["fold"], np.int64))

    def binned(self, cuts: Sequence[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(c, self.x[:, j]) for j, c in enumerate(cuts)], 1).astype(np.uint8)

    def drawn(self, seed: int, fit: int) -> np.ndarray:
        """How often each row is in the bootstrap sample of a tree."""
        return np.random.default_rng([seed, fit, self.number]).poisson(1.0, len(self.y)).astype(np.uint8)


def _blocks(rows: DataFrame, features: Sequence[str], target: str, fold_col: str) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns], 1) for b in batches if b.num_rows]
        if parts:
            table = np.concatenate(parts)
            yield pa.RecordBatch.from_pydict({
                "block": [TaskContext.get().partitionId()], "x": [table[:, 2:].tobytes()], "y": [table[:, 1].tobytes()],
                "fold": [table[:, 0].astype(np.int64).tobytes()],
            })

    return rows.sortWithinPartitions(*rows.columns).select(*[F.col(c).cast("double") for c in [fold_col, target, *features]]).mapInArrow(
        pack, "block long, x binary, y binary, fold binary"
    )


def _walk(x: np.ndarray, top: Mapping[int, tuple]) -> np.ndarray:
    """The node of each row after the splits in ``top``. Node n has the children 2n and 2n + 1; the root is 1."""
    node = np.ones(len(x), np.int64)
    for n in sorted(top):
        feature, cut = top[n][:2]
        if feature >= 0:
            here = np.flatnonzero(node == n)
            node[here] = 2 * n + (x[here, feature] > cut)
    return node


def cross_validate_forests(
    rows: DataFrame, features: Sequence[str], target: str, settings: Sequence[Mapping], fold_col: str, seed: int, group_rows: int = GROUP_ROWS
) -> list[float]:
    """The mean over folds of each setting's root mean squared error on the fold that its forest did not see."""
    sizes = {int(k): n for k, n in rows.groupBy(fold_col).count().sort(fold_col).collect()}
    n_rows = sum(sizes.values())
    # the count follows from the rows alone, so that a seeded search repeats on any cluster
    spread = rows.repartition(max(min(-(-n_rows // 2_000), 64), -(-n_rows // 20_000)), *rows.columns)
    cuts = cut_points(spread, features, fold_col, list(sizes))
    blocks = _blocks(spread, features, target, fold_col).persist()
    errors = np.zeros(len(settings))
    try:
        for group in shared_fits("forest", settings):
            errors[group] = _shared_forest_errors(blocks, sizes, cuts, [settings[j] for j in group], seed, group_rows)
    finally:
        blocks.unpersist()
    return [float(e) for e in errors]


def _shared_forest_errors(
    blocks: DataFrame, sizes: Mapping[int, int], cuts: list[list[np.ndarray]], settings: Sequence[Mapping], seed: int, group_rows: int
) -> np.ndarray:
    folds, n_features = list(sizes), len(cuts[0])
    n_trees, min_rows = max(s["n_trees"] for s in settings), settings[0]["min_rows_per_leaf"]
    n_tried = TRIED[settings[0]["feature_subset"]](n_features)
    depths = sorted({s["max_depth"] for s in settings})
    n_rows = sum(sizes.values())
    # a tree is numbered by its left-out fold and its place in the forest
    top: dict[int, dict[int, tuple]] = {fit: {} for fit in range(len(folds) * n_trees)}
    large = {(fit, 1) for fit in top if n_rows - sizes[folds[fit // n_trees]] > group_rows}

    def features_tried(fit: int, node: int) -> np.ndarray:
        return np.random.default_rng([seed, fit, node]).permutation(n_features)[None, :n_tried]

    while large:
        wanted: dict[int, list[int]] = {}
        for fit, node in sorted(large):
            wanted.setdefault(fit, []).append(node)

        def add_up(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            for block in Block.read(batches, n_features):
                for k, fold in enumerate(folds):
                    learns, binned = block.fold != fold, block.binned(cuts[k])
                    for fit in range(k * n_trees, (k + 1) * n_trees):
                        if fit in wanted:
                            w, at, found = block.drawn(seed, fit) * learns, _walk(binned, top[fit]), []
                            for node in wanted[fit]:
                                here = np.flatnonzero((at == node) & (w > 0))
                                found.append(bin_sums(binned, w, block.y, here, np.zeros_like(here), features_tried(fit, node)).tobytes())
                            yield pa.RecordBatch.from_pydict({
                                "fit": [fit] * len(found), "node": wanted[fit], "block": [block.number] * len(found), "sums": found
                            })

        def choose(key: tuple, parts: pa.Table) -> pa.Table:
            fit, node = (v.as_py() for v in key)
            total = sum(np.frombuffer(s) for s in parts.sort_by("block")["sums"].to_pylist()).reshape(2, 1, n_tried, N_BINS)
            split, place, cut, *sides = (v[0] for v in best_splits(*total, min_rows))
            feature = features_tried(fit, node)[0, place] if split else -1
            mean = total[1, 0, 0].sum() / total[0, 0, 0].sum()
            return pa.table({"fit": [fit], "node": [node], "split": [[float(v) for v in (feature, cut, mean, *sides)]]})

        chosen = blocks.mapInArrow(add_up, "fit long, node long, block long, sums binary").groupBy("fit", "node").applyInArrow(
            choose, "fit long, node long, split array<double>"
        ).collect()
        large = set()
        for fit, node, (feature, cut, mean, left_n, right_n, left_mean, right_mean) in chosen:
            top[fit][node] = int(feature), int(cut), mean, left_mean, right_mean
            if feature >= 0 and node.bit_length() < max(depths):
                large |= {(fit, child) for child, n in ((2 * node, left_n), (2 * node + 1, right_n)) if n > group_rows}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.read(batches, n_features):
            for k, fold in enumerate(folds):
                learns, binned = block.fold != fold, block.binned(cuts[k])
                for fit in range(k * n_trees, (k + 1) * n_trees):
                    w, at, parts = block.drawn(seed, fit) * learns, _walk(binned, top[fit]), []
                    for node in np.unique(at):
                        here = np.flatnonzero((at == node) & ((w > 0) | ~learns))
                        if len(here):
                            parts.append((
                                fit, int(node), block.number, here.astype(np.uint32).tobytes(), binned[here].tobytes(), w[here].tobytes(), block.y[here].tobytes()
                            ))
                    if parts:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], ["fit", "node", "block", "place", "x", "w", "y"])

    def predict(key: tuple, parts: pa.Table) -> pa.Table:
        fit, node = (v.as_py() for v in key)
        parts = parts.sort_by("block")
        place, x, w, y = (
            np.frombuffer(b"".join(parts[name].to_pylist()), dtype) for name, dtype in (("place", np.uint32), ("x", np.uint8), ("w", np.uint8), ("y", float))
        )
        x, left_out = x.reshape(-1, n_features), w == 0
        depth = node.bit_length() - 1
        levels = [0 if top[fit].get(node, (0,))[0] < 0 else max(0, d - depth) for d in depths]
        rng = np.random.default_rng([seed, fit, node])
        guesses = grow(x[~left_out], w[~left_out], y[~left_out], x[left_out], levels, n_tried, min_rows, rng)
        for guess, d in zip(guesses, depths):
            if d < depth:
                # a tree of this depth ended above
                guess[:] = top[fit][node >> (depth - d)][2] if node >> (depth - d) in top[fit] else np.nan
        block = np.repeat(parts["block"].to_numpy(), [len(b) // 4 for b in parts["place"].to_pylist()])[left_out]
        place, y, guesses = place[left_out], y[left_out], np.stack(guesses, 1)
        numbers, starts = np.unique(block, return_index=True)
        pieces = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(block)])]
        return pa.table({
            "fold": pa.array([fit // n_trees] * len(pieces), pa.int64()), "block": pa.array(numbers, pa.int64()),
            "tree": pa.array([fit % n_trees] * len(pieces), pa.int64()),
            **{name: pa.array([v[p].tobytes() for p in pieces], pa.binary()) for name, v in (("place", place), ("y", y), ("guesses", guesses))},
        })

    def compare(key: tuple, parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("tree")
        place = [np.frombuffer(p, np.uint32) for p in parts["place"].to_pylist()]
        size = 1 + max(int(p.max()) for p in place)
        target, sums = np.full(size, np.nan), np.zeros((len(settings), size))
        for tree, at, y, guesses in zip(parts["tree"].to_pylist(), place, parts["y"].to_pylist(), parts["guesses"].to_pylist()):
            target[at] = np.frombuffer(y)
            guesses = np.frombuffer(guesses).reshape(-1, len(depths))
            for s, setting in enumerate(settings):
                if tree < setting["n_trees"]:
                    sums[s, at] += guesses[:, depths.index(setting["max_depth"])] / setting["n_trees"]
        left_out = ~np.isnan(target)
        return pa.table({"fold": [key[0].as_py()], "squares": [((sums - target)[:, left_out] ** 2).sum(axis=1)]})

    # growing takes far longer than reading, so small inputs are spread as well
    tasks = max(4 * blocks.sparkSession.sparkContext.defaultParallelism, n_rows * len(top) // 2_000_000)
    sent = blocks.mapInArrow(send, "fit long, node long, block long, place binary, x binary, w binary, y binary").repartition(tasks, "fit", "node")
    guesses = sent.groupBy("fit", "node").applyInArrow(predict, "fold long, block long, tree long, place binary, y binary, guesses binary")
    squares = guesses.groupBy("fold", "block").applyInArrow(compare, "fold long, squares array<double>")
    found = squares.groupBy("fold").agg(*[F.sum(F.get("squares", F.lit(s))) for s in range(len(settings))]).collect()
    return np.mean([np.sqrt(np.array(totals) / sizes[folds[k]]) for k, *totals in sorted(found)], axis=0)
