"""Gradient-boosted regression trees with squared error, grown from sums over binned rows.

Each input is cut into at most ``MAX_BINS`` bins once; a row is then one byte per input and
its gradient. A tree grows level by level. For each level every task sums the gradients of
its rows by open node, input and bin; the sums of all tasks give each node's best split. So
a level is one short Spark job over compact rows that stay in the executors' storage, and the
driver handles sums and splits, never rows. Only the smaller side of each split is summed:
the other side is what it leaves of the sums of both.

As MLlib's booster does, the first tree is fitted to the label and counts in full. The others
are fitted to the negative gradient, twice the rest, and count with the step size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.session import checkpoint_root

MAX_BINS = 255
BLOCK_ROWS, PARTITION_ROWS = 500_000, 4_000_000
# Open nodes whose sums are built in one job, and up to how many bytes of sums the driver adds up itself.
NODES_AT_ONCE, DRIVER_BYTES = 1024, 32_000_000
CHECKPOINT_TREES = 10


@dataclass
class Tree:
    """Nodes in the order they were made; the children of a split are neighbours.

    A row goes to ``child`` if its input is at most the cut, else to the node after it.
    A leaf is its own child, and its cut is never exceeded.
    """

    feature: list[int] = field(default_factory=list)
    cut: list[float] = field(default_factory=list)
    child: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    def add(self, value: float) -> int:
        node = len(self.child)
        for column, x in ((self.feature, 0), (self.cut, np.inf), (self.child, node), (self.value, value), (self.gain, 0.0)):
            column.append(x)
        return node

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.array(self.feature, "int64"), np.array(self.cut), np.array(self.child, "int64")


def leaves(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray) -> np.ndarray:
    """The node that each row ends in; ``x`` has one row per input."""
    flat, n = x.reshape(-1), x.shape[1]
    rows, node = np.arange(n), np.zeros(n, "int64")
    while True:
        below = child[node] + (flat[feature[node] * n + rows] > cut[node])
        if np.array_equal(below, node):
            return node
        node = below


def bin_edges(rows: DataFrame, inputs: Sequence[str]) -> list[np.ndarray]:
    """Cuts between bins: halfway between all values of an input, or at quantiles if it has too many."""
    distinct = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in inputs]).first()
    few = [c for c in inputs if distinct[c] <= 2 * MAX_BINS]
    shares = [i / MAX_BINS for i in range(1, MAX_BINS)]
    many = [c for c in inputs if distinct[c] > MAX_BINS // 2]
    found = rows.agg(
        F.lit(0).alias("_none"),
        *[F.collect_set(c).alias(f"all_{c}") for c in few],
        *[F.percentile_approx(c, shares, 10_000).alias(f"some_{c}") for c in many],
    ).first()
    edges = []
    for c in inputs:
        values = np.unique(found[f"all_{c}"]) if c in few else None
        if values is not None and (len(values) <= MAX_BINS or c not in many):
            edges.append((values[1:] + values[:-1]) / 2)
        else:
            edges.append(np.unique(found[f"some_{c}"]))
    return edges


def binned(rows: DataFrame, inputs: Sequence[str], label: str, edges: list[np.ndarray], parts: int) -> RDD:
    """Blocks of rows, dealt evenly to partitions: bin numbers (one array row per input) and the label as first gradient."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            x, y = np.concatenate([b[0] for b in held], axis=1), np.concatenate([b[1] for b in held])
            held.clear()
            return pa.record_batch([pa.array([x.tobytes()], pa.binary()), pa.array([y.tobytes()], pa.binary())], ["x", "y"])

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if any(np.isnan(c).any() for c in columns):
                raise ValueError("training rows hold null or NaN")
            x = np.array([np.searchsorted(e, c, side="left") for e, c in zip(edges, columns)], "uint8")
            held.append((x, columns[-1]))
            if sum(len(y) for _, y in held) >= BLOCK_ROWS:
                yield block()
        if held:
            yield block()

    def deal(task: int, found) -> Iterator[tuple]:
        for i, row in enumerate(found):
            x, y = np.frombuffer(row.x, "uint8").reshape(len(inputs), -1), np.frombuffer(row.y)
            for k in range(parts):
                yield (k + task) % parts, ((task, i), x[:, k::parts].copy(), y[k::parts].copy())

    def joined(dealt) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pieces = sorted((p for _, p in dealt), key=lambda p: p[0])  # so that reruns agree
        if pieces:
            x, y = np.concatenate([x for _, x, _ in pieces], axis=1), np.concatenate([y for _, _, y in pieces])
            for i in range(0, len(y), BLOCK_ROWS):
                yield x[:, i : i + BLOCK_ROWS].copy(), y[i : i + BLOCK_ROWS].copy()

    data = rows.select(*[F.col(c).cast("double") for c in (*inputs, label)])
    blocks = data.mapInArrow(pack, "x binary, y binary").rdd
    return blocks.mapPartitionsWithIndex(deal).partitionBy(parts, int).mapPartitions(joined)


def reached(x: np.ndarray, tree: tuple, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each wanted node that rows of a block come to, with the places of these rows. No wanted node is below another."""
    feature, cut, child = (a.tolist() for a in tree)
    leads = wanted.tolist()
    for node in range(len(child) - 1, -1, -1):
        if child[node] != node:
            leads[node] = leads[node] or leads[child[node]] or leads[child[node] + 1]
    ahead = [(0, np.arange(x.shape[1]))]
    while ahead:
        node, rows = ahead.pop()
        if wanted[node]:
            yield node, rows
            continue
        above = x[feature[node]].take(rows) > cut[node]
        for below, side in ((child[node], ~above), (child[node] + 1, above)):
            if leads[below]:
                ahead.append((below, rows[side]))


def level_sums(blocks, tree: tuple, nodes: list[int], starts: np.ndarray) -> np.ndarray:
    """Row counts and gradient sums by node and bin, over a task's blocks."""
    out = np.zeros((2, len(nodes), int(starts[-1])))
    slot = np.full(len(tree[0]), -1)
    slot[nodes] = np.arange(len(nodes))
    for x, gradient in blocks:
        found = list(reached(x, tree, slot >= 0))
        at = np.repeat(slot[[node for node, _ in found]], [len(rows) for _, rows in found])
        rows = np.concatenate([rows for _, rows in found])
        gradient = gradient.take(rows)
        for column, a, b in zip(x, starts.tolist(), starts[1:].tolist()):
            key, cells = at * (b - a), len(nodes) * (b - a)
            key += column.take(rows)
            out[0, :, a:b] += np.bincount(key, minlength=cells).reshape(len(nodes), -1)
            out[1, :, a:b] += np.bincount(key, gradient, minlength=cells).reshape(len(nodes), -1)
    return out


def best_splits(sums: np.ndarray, starts: np.ndarray, min_rows: int) -> list[tuple | None]:
    """Per node (input, bin, gain, rows and sum on the left, rows and sum on the right), None without a gain."""
    first = sums[:, :, : starts[1]].sum(axis=2)
    total, whole = first[0][:, None], first[1][:, None]
    best: list[tuple | None] = [None] * len(total)
    top = 1e-9 * total[:, 0]
    for f, (a, b) in enumerate(zip(starts, starts[1:])):
        if b - a < 2:
            continue
        n, s = np.cumsum(sums[:, :, a : b - 1], axis=2)
        rest, other = total - n, whole - s
        fits = (n >= min_rows) & (rest >= min_rows)
        gain = np.where(fits, s**2 / np.maximum(n, 1) + other**2 / np.maximum(rest, 1) - whole**2 / total, -np.inf)
        at = gain.argmax(axis=1)
        # Inputs that part the rows alike tie but for rounding: the first of them wins.
        for i in np.flatnonzero(gain[np.arange(len(at)), at] > top * (1 + 1e-9)):
            k = at[i]
            top[i] = gain[i, k]
            best[i] = (f, int(k), float(top[i]), float(n[i, k]), float(s[i, k]), float(rest[i, k]), float(other[i, k]))
    return best


def _added(data: RDD, tree: tuple, nodes: list[int], starts: np.ndarray) -> np.ndarray:
    """The sums of some nodes over all tasks, added up by the driver."""
    return np.sum(data.mapPartitions(lambda blocks: [level_sums(blocks, tree, nodes, starts)]).collect(), axis=0)


def _dealt_splits(data: RDD, tree: tuple, nodes: list[int], starts: np.ndarray, min_rows: int) -> list[tuple | None]:
    """The best split of each node, from sums that tasks add up."""
    groups = min(data.getNumPartitions(), len(nodes))

    def dealt(task: int, blocks) -> Iterator[tuple]:
        sums = level_sums(blocks, tree, nodes, starts)
        return ((g, (task, sums[:, g::groups])) for g in range(groups))

    def added(parts) -> list[tuple | None]:  # in the order of tasks, so that reruns agree
        return best_splits(sum(x for _, x in sorted(parts, key=lambda p: p[0])), starts, min_rows)

    found = dict(data.mapPartitionsWithIndex(dealt).groupByKey(groups).mapValues(added).collect())
    return [found[i % groups][i // groups] for i in range(len(nodes))]


def grow(data: RDD, starts: np.ndarray, max_depth: int, min_rows: int) -> Tree:
    """A tree fitted to the gradients; its cuts are bin numbers."""

    def few(nodes: Sequence) -> bool:
        return 16 * len(nodes) * int(starts[-1]) * data.getNumPartitions() <= DRIVER_BYTES

    tree = Tree()
    opened = [tree.add(0.0)]
    sums, pairs = None, []  # of the level above; (place of the split node, smaller side, larger side)
    for _ in range(max_depth):
        arrays = tree.arrays()
        if sums is not None and few(pairs):
            above, small, large = (list(x) for x in zip(*pairs))
            part = _added(data, arrays, small, starts)
            place = {node: i for i, node in enumerate(small + large)}
            sums = np.concatenate([part, sums[:, above] - part], axis=1)[:, [place[node] for node in opened]]
            sums[1][sums[0] == 0] = 0.0  # an empty bin keeps no rounding error, which could move a cut
        else:
            sums = _added(data, arrays, opened, starts) if few(opened) else None
        if sums is not None:
            splits = best_splits(sums, starts, min_rows)
        else:
            some = [opened[i : i + NODES_AT_ONCE] for i in range(0, len(opened), NODES_AT_ONCE)]
            splits = [split for nodes in some for split in _dealt_splits(data, arrays, nodes, starts, min_rows)]
        following, pairs = [], []
        for i, (node, split) in enumerate(zip(opened, splits)):
            if split is None:
                continue
            f, k, gain, *sides = split
            if node == 0:
                tree.value[0] = (sides[1] + sides[3]) / (sides[0] + sides[2])
            left, right = tree.add(sides[1] / sides[0]), tree.add(sides[3] / sides[2])
            tree.feature[node], tree.cut[node], tree.child[node], tree.gain[node] = f, k, left, gain
            large = [child for child, n in ((left, sides[0]), (right, sides[2])) if n >= 2 * min_rows]
            if large:
                following += large
                pairs.append((i, left, right) if sides[0] <= sides[2] else (i, right, left))
        opened = following
        if not opened:
            break
    if len(tree.child) == 1:  # nothing to split: the mean of all
        n, total = data.map(lambda b: np.array([len(b[1]), b[1].sum()])).reduce(np.add)
        tree.value[0] = float(total / n)
    return tree


def fit_trees(
    rows: DataFrame, inputs: Sequence[str], label: str, n_trees: int, learning_rate: float, max_depth: int, min_rows: int = 20
) -> list[Tree]:
    """The trees of a booster; a forecast is the sum of the values of a row's leaves."""
    checkpoint_root(rows.sparkSession)
    edges = bin_edges(rows, inputs)
    starts = np.cumsum([0] + [len(e) + 1 for e in edges])
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = cores * -(-rows.count() // (cores * PARTITION_ROWS))
    data = binned(rows, inputs, label, edges, parts)
    data = data.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    trees, old = [], None
    for t in range(n_trees):
        tree = grow(data, starts, max_depth, min_rows)
        if old is not None:
            old.unpersist()
        if t + 1 < n_trees:
            scale, keep = (2.0, 2.0) if t == 0 else (learning_rate, 1.0)
            arrays, steps = tree.arrays(), np.array(tree.value) * scale

            def renewed(block, arrays=arrays, steps=steps, keep=keep):
                x, gradient = block[0], keep * block[1]
                for leaf, rows in reached(x, arrays, arrays[2] == np.arange(len(steps))):
                    gradient[rows] -= steps[leaf]
                return x, gradient

            old, data = data, data.map(renewed, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if t % CHECKPOINT_TREES == CHECKPOINT_TREES - 1:
                data.checkpoint()
        weight = 1.0 if t == 0 else learning_rate / 2
        tree.value = [weight * v for v in tree.value]
        tree.cut = [float(edges[f][int(k)]) if np.isfinite(k) else k for f, k in zip(tree.feature, tree.cut)]
        trees.append(tree)
    data.unpersist()
    return trees


def forecast(trees: list[tuple], x: np.ndarray) -> np.ndarray:
    """The sum of the trees' values for each row; ``x`` has one row per input."""
    total = np.zeros(x.shape[1])
    for feature, cut, child, value in trees:
        total += value[leaves(x, feature, cut, child)]
    return total
