"""Cross-validate single and boosted trees without building a model of any.

All trees of a search grow together. Rows stay where they are: in each pass, tasks add up their targets by
node, feature and bin for every tree, and only the chosen splits reach the driver. Boosted trees are shallow and
grow in this way to their end. Deep ones do while a node has more than ``GROUP_ROWS`` rows; the rows of smaller
nodes are sent to a task that grows what is left, and the rows of the fold that was left out go with them.

Splits are weighed as MLlib's trees do it, so the errors are those of its models.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavelab.operators.forest_search import GROUP_ROWS, _blocks
from pavelab.operators.tree_search import shared_fits

#: cuts follow from about so many rows at any size of the table, as in MLlib
CUT_ROWS = 12_500
#: nodes whose sums a task holds at once
NODES_AT_ONCE = 512


@dataclass
class Tree:
    """A growing tree by node, the root first. A leaf has no feature (-1); the right child follows the left one."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    #: the least gain of the splits above, and their number
    gain: list[float] = field(default_factory=lambda: [np.inf])
    depth: list[int] = field(default_factory=lambda: [0])
    parent: list[int] = field(default_factory=lambda: [-1])
    variance: list[float] = field(default_factory=lambda: [np.nan])

    def split(self, node: int, found: Splits) -> list[tuple[int, int]]:
        """Take over the split of one node, and return its new nodes with their numbers of rows."""
        self.value[node] = float(found.mean[0])
        if found.feature[0] < 0:
            return []
        self.feature[node], self.cut[node], self.left[node] = int(found.feature[0]), int(found.cut[0]), len(self.feature)
        for value, variance in zip(found.means[0].tolist(), found.variances[0].tolist()):
            self.feature.append(-1)
            self.cut.append(0)
            self.left.append(0)
            self.value.append(value)
            self.gain.append(min(self.gain[node], float(found.gain[0])))
            self.depth.append(self.depth[node] + 1)
            self.parent.append(node)
            self.variance.append(variance)
        return [(self.left[node] + side, int(n)) for side, n in enumerate(found.sizes[0])]

    def reached(self, x: np.ndarray) -> np.ndarray:
        """The node of each row."""
        feature, cut, left = np.array(self.feature), np.array(self.cut), np.array(self.left)
        at, moving = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(moving := moving[feature[at[moving]] >= 0]):
            node = at[moving]
            at[moving] = left[node] + (x[moving, feature[node]] > cut[node])
        return at


@dataclass
class Splits:
    """The best split of each node: no feature (-1) if none has a gain. Sizes, means and variances are those of both sides."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    mean: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def node_sums(x: np.ndarray, y: np.ndarray, node: np.ndarray, n_nodes: int, n_bins: int) -> np.ndarray:
    """Number, sum and sum of squares of the targets by node, feature and bin."""
    found = np.empty((3, n_nodes, x.shape[1], n_bins))
    start, squares = node * n_bins, y * y
    for j in range(x.shape[1]):
        cells = start + x[:, j]
        for sums, weights in zip(found, (None, y, squares)):
            sums[:, j] = np.bincount(cells, weights, n_nodes * n_bins).reshape(n_nodes, n_bins)
    return found


def best_splits(sums: np.ndarray, own: np.ndarray, min_rows: int) -> Splits:
    """The splits that lower the variance most; the first feature and cut of equal ones.

    ``own`` is the variance of each node as its parent's split gave it, NaN for a root. Small nodes often have several
    splits of the same gain, and this number must not differ between them by rounding.
    """

    def variance(part: np.ndarray) -> np.ndarray:
        return (part[2] - part[1] * part[1] / part[0]) / part[0]

    upto = sums.cumsum(-1)
    total, left = upto[..., -1:], upto[..., :-1]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = np.where(np.isnan(own), variance(left[:, :, 0, 0] + right[:, :, 0, 0]), own)[:, None, None]
        gain = whole - left[0] / total[0] * variance(left) - right[0] / total[0] * variance(right)
    gain[(left[0] < min_rows) | (right[0] < min_rows)] = -np.inf
    nodes = np.arange(sums.shape[1])
    feature, cut = np.divmod(gain.reshape(len(nodes), -1).argmax(1), gain.shape[2])
    at = nodes, feature, cut
    sides = np.stack([left[:, *at], right[:, *at]], 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        means, variances = sides[1] / sides[0], variance(sides)
    return Splits(np.where(gain[at] > 0, feature, -1), cut, gain[at], total[1, :, 0, 0] / total[0, :, 0, 0], sides[0], means, variances)


def cut_values(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Where a feature can be cut: between all its values if few, else so that bins hold about as many rows each."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[1:] + distinct[:-1]) / 2
    if len(middles) < n_bins:
        return middles
    upto, stride, cuts = np.cumsum(counts).tolist(), len(values) / n_bins, []
    target = stride
    for k, (before, after) in enumerate(zip(upto, upto[1:])):
        if abs(before - target) < abs(after - target):
            cuts.append(k)
            target += stride
    return middles[cuts]


@dataclass(frozen=True)
class Fit:
    """One fit to make: the fold it leaves out, which cuts it uses, and the numbers of the settings it answers."""

    fold: int
    cuts: int
    n_bins: int
    min_rows: int
    settings: tuple[int, ...]


@dataclass
class Rows:
    """Some rows, binned in every way that fits need, and what each boosted ensemble predicts for them."""

    number: int
    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    guess: np.ndarray | None = None

    def targets(self, fit: int) -> np.ndarray:
        return self.y if self.guess is None else 2 * (self.y - self.guess[fit])


def _prepare(
    rows: DataFrame, features: Sequence[str], target: str, settings: Sequence[Mapping], family: str, fold_col: str
) -> tuple[list[Fit], RDD, dict[int, int]]:
    """The fits to make, the rows packed for them, and the number of rows in each fold."""
    sizes = {int(k): n for k, n in rows.groupBy(fold_col).count().sort(fold_col).collect()}
    n_rows = sum(sizes.values())
    some = rows if n_rows <= CUT_ROWS else rows.sample(False, CUT_ROWS / n_rows, 42)
    some = some.select(*[F.col(c).cast("double") for c in [fold_col, *features]]).toArrow()
    fold, *columns = (c.to_numpy() for c in some.columns)
    cuts, numbers, fits = [], {}, []
    for group in shared_fits(family, settings):
        first = settings[group[0]]
        for k in sizes:
            key = k, max(2, min(first.get("max_bins", 32), n_rows - sizes[k]))
            if key not in numbers:
                numbers[key] = len(cuts)
                cuts.append([cut_values(c[fold != k], key[1]) for c in columns])
            fits.append(Fit(k, numbers[key], key[1], first.get("min_rows_per_leaf", 1), tuple(group)))

    def packed(row) -> Rows:
        x = np.frombuffer(row["x"]).reshape(-1, len(features))
        binned = np.stack([np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(own)], 1).astype(np.uint8) for own in cuts])
        return Rows(row["block"], binned, np.frombuffer(row["y"]), np.frombuffer(row["fold"], np.int64))

    # follows from the rows alone, so that a search repeats on any cluster
    parts = max(min(-(-n_rows // 10_000), 64), -(-n_rows // 200_000))
    return fits, _blocks(rows.repartition(parts, *rows.columns), features, target, fold_col).rdd.map(packed), sizes


def _split_nodes(
    rows: RDD, fits: Sequence[Fit], trees: Sequence[Tree], wanted: Mapping[int, Sequence[int]], parallelism: int
) -> list[tuple[int, int, int]]:
    """Split the ``wanted`` nodes of each tree from the sums of all tasks; returns tree, node and size of the new nodes."""

    def add_up(part: Rows) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for t, nodes in wanted.items():
            fit, x = fits[t], part.x[fits[t].cuts]
            slot = np.full(len(trees[t].feature), -1)
            slot[nodes] = np.arange(len(nodes))
            at = slot[trees[t].reached(x)]
            here = np.flatnonzero((at >= 0) & (part.fold != fit.fold))
            sums = node_sums(x[here], part.targets(t)[here], at[here], len(nodes), fit.n_bins)
            for k, node in enumerate(nodes):
                yield (t, node), sums[:, k : k + 1]

    def choose(found: tuple) -> tuple[tuple[int, int], Splits]:
        (t, node), sums = found
        return found[0], best_splits(sums, np.array([trees[t].variance[node]]), fits[t].min_rows)

    chosen = rows.flatMap(add_up).reduceByKey(np.add, min(parallelism, rows.getNumPartitions())).map(choose).collect()
    return [(t, *child) for (t, node), found in sorted(chosen, key=lambda c: c[0]) for child in trees[t].split(node, found)]


def cross_validate_boosted(
    rows: DataFrame, features: Sequence[str], target: str, settings: Sequence[Mapping], fold_col: str, parallelism: int = 8
) -> list[float]:
    """The mean over folds of each setting's root mean squared error on the fold that its trees did not see."""
    fits, state, sizes = _prepare(rows, features, target, settings, "boosted", fold_col)
    state.persist()
    first = [settings[fit.settings[0]] for fit in fits]
    errors = np.zeros((len(settings), len(sizes)))
    try:
        for done in range(max(s["n_rounds"] for s in first)):
            trees = [Tree() for _ in fits]
            wanted = {t: [0] for t, s in enumerate(first) if done < s["n_rounds"]}
            while wanted:
                children, wanted = _split_nodes(state, fits, trees, wanted, parallelism), {}
                for t, node, n in children:
                    if n > 1 and trees[t].depth[node] < first[t]["max_depth"]:
                        wanted.setdefault(t, []).append(node)
            # the first tree counts in full
            steps = [s["step_size"] if done else 1.0 for s in first]

            def advance(part: Rows, trees=trees, steps=steps) -> Rows:
                added = np.stack([step * np.array(tree.value)[tree.reached(part.x[fit.cuts])] for fit, tree, step in zip(fits, trees, steps)])
                return Rows(part.number, part.x, part.y, part.fold, added if part.guess is None else part.guess + added)

            def squares(part: Rows) -> np.ndarray:
                return np.array([((part.y - guess)[part.fold == fit.fold] ** 2).sum() for fit, guess in zip(fits, part.guess)])

            before, state = state, state.map(advance).persist()
            for fit, total in zip(fits, state.map(squares).reduce(np.add)):
                for j in fit.settings:
                    if settings[j]["n_rounds"] == done + 1:
                        errors[j, list(sizes).index(fit.fold)] = np.sqrt(total / sizes[fit.fold])
            before.unpersist()
    finally:
        state.unpersist()
    return [float(e) for e in errors.mean(axis=1)]


def nested_guesses(
    x: np.ndarray, y: np.ndarray, left_out: np.ndarray, limits: Sequence[tuple[int, float]], guesses: np.ndarray, least: float, variance: float,
    min_rows: int, n_bins: int,
) -> np.ndarray:
    """Grow a node from its rows, and predict the ``left_out`` rows for each limit of further levels and least gain.

    ``guesses`` are those of the node for each limit, and ``least`` is the least gain of the splits above;
    ``variance`` is that of the node, or NaN for a root.
    """
    found = np.repeat(guesses[:, None], len(left_out), 1)
    least, variances = np.full(len(left_out), least), np.array([variance])
    learning, node = np.arange(len(y)), np.zeros(len(y), np.int64)
    moving, reached, n_nodes = np.arange(len(left_out)), np.zeros(len(left_out), np.int64), 1
    for level in range(max(levels for levels, _ in limits)):
        if not len(learning) or not len(moving):
            break
        order = np.argsort(node, kind="stable")
        learning, node = learning[order], node[order]
        parts = []
        for start in range(0, n_nodes, NODES_AT_ONCE):
            n = min(NODES_AT_ONCE, n_nodes - start)
            own = slice(*np.searchsorted(node, [start, start + n]))
            parts.append(best_splits(node_sums(x[learning[own]], y[learning[own]], node[own] - start, n, n_bins), variances[start : start + n], min_rows))
        feature, cut, gain, sizes, means, variances = (
            np.concatenate([getattr(p, name) for p in parts]) for name in ("feature", "cut", "gain", "sizes", "means", "variances")
        )
        is_open = np.repeat(feature >= 0, 2) & (sizes.ravel() >= max(2, 2 * min_rows))
        number = np.cumsum(is_open) - 1

        parted = feature[reached] >= 0
        moving, reached = moving[parted], reached[parted]
        below = 2 * reached + (left_out[moving, feature[reached]] > cut[reached])
        least[moving] = np.minimum(least[moving], gain[reached])
        for guess, (levels, min_gain) in zip(found, limits):
            goes = (level < levels) & (least[moving] >= min_gain)
            guess[moving[goes]] = means.ravel()[below[goes]]
        moving, reached = moving[is_open[below]], number[below[is_open[below]]]

        parted = feature[node] >= 0
        learning, node = learning[parted], node[parted]
        below = 2 * node + (x[learning, feature[node]] > cut[node])
        learning, node, n_nodes = learning[is_open[below]], number[below[is_open[below]]], int(is_open.sum())
        variances = variances.ravel()[is_open]
    return found


def cross_validate_trees(
    rows: DataFrame, features: Sequence[str], target: str, settings: Sequence[Mapping], fold_col: str, parallelism: int = 8, group_rows: int = GROUP_ROWS
) -> list[float]:
    """The mean over folds of each setting's root mean squared error on the fold that its tree did not see."""
    fits, packed, sizes = _prepare(rows, features, target, settings, "tree", fold_col)
    packed.persist()
    trees, n_rows = [Tree() for _ in fits], sum(sizes.values())
    depths = [settings[fit.settings[0]]["max_depth"] for fit in fits]

    def send(part: Rows) -> Iterator[tuple]:
        for t, fit in enumerate(fits):
            x = part.x[fit.cuts]
            at = trees[t].reached(x)
            for node in np.unique(at):
                here = at == node
                yield (t, int(node)), (part.number, x[here], part.y[here], part.fold[here] == fit.fold)

    def squares(group: tuple) -> tuple[int, np.ndarray]:
        (t, node), parts = group
        fit, tree = fits[t], trees[t]
        x, y, out = (np.concatenate(c) for c in list(zip(*sorted(parts, key=lambda p: p[0])))[1:])
        limits = [(settings[j]["max_depth"] - tree.depth[node], settings[j]["min_gain"]) for j in fit.settings]
        guesses = []
        for levels, min_gain in limits:
            # a tree with a smaller depth or a larger least gain may have ended above
            end = node
            while levels < 0 or tree.gain[end] < min_gain:
                end, levels = tree.parent[end], levels + 1
            guesses.append(tree.value[end] if end or node else y[~out].mean())
        found = nested_guesses(x[~out], y[~out], x[out], limits, np.array(guesses), tree.gain[node], tree.variance[node], fit.min_rows, fit.n_bins)
        return t, ((found - y[out]) ** 2).sum(axis=1)

    try:
        wanted = {t: [0] for t, fit in enumerate(fits) if n_rows - sizes[fit.fold] > group_rows}
        while wanted:
            children, wanted = _split_nodes(packed, fits, trees, wanted, parallelism), {}
            for t, node, n in children:
                if n > group_rows and trees[t].depth[node] < depths[t]:
                    wanted.setdefault(t, []).append(node)
        tasks = max(4 * len(fits), n_rows * len(fits) // 2_000_000)
        totals = packed.flatMap(send).groupByKey(tasks).map(squares).reduceByKey(np.add, 1).collect()
    finally:
        packed.unpersist()
    errors = np.zeros((len(settings), len(sizes)))
    for t, total in totals:
        errors[list(fits[t].settings), list(sizes).index(fits[t].fold)] = np.sqrt(total / sizes[fits[t].fold])
    return [float(e) for e in errors.mean(axis=1)]
