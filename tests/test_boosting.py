"""Trees against a search over all splits, and the two ways to add up the sums of tasks against each other."""

from __future__ import annotations

import numpy as np

from dockcast.model import boosting

ROWS = [(float(i % 7), float(i * 31 % 50), float((i % 7 > 3) * 5 + i * 31 % 50 // 20)) for i in range(400)]


def best_pair(rows: list[tuple]) -> tuple[float, float, float]:
    """The smallest squared error that one split leaves, and the means of its sides."""
    tried = []
    for f in (0, 1):
        for cut in {r[f] for r in rows}:
            low, high = [r[2] for r in rows if r[f] <= cut], [r[2] for r in rows if r[f] > cut]
            if min(len(low), len(high)) >= 20:
                tried.append((len(low) * np.var(low) + len(high) * np.var(high), np.mean(low), np.mean(high)))
    return min(tried)


def test_first_tree_takes_the_best_split(spark):
    df = spark.createDataFrame(ROWS, "a double, b double, y double").repartition(3)
    (tree,) = boosting.fit_trees(df, ["a", "b"], "y", 1, 0.1, 1)
    _, low, high = best_pair(ROWS)
    np.testing.assert_allclose(tree.value[1:], [low, high])


def test_sums_added_by_tasks_give_the_same_trees(spark, monkeypatch):
    df = spark.createDataFrame(ROWS, "a double, b double, y double").repartition(3)
    trees = boosting.fit_trees(df, ["a", "b"], "y", 3, 0.1, 4)
    monkeypatch.setattr(boosting, "DRIVER_BYTES", 0)
    for one, other in zip(trees, boosting.fit_trees(df, ["a", "b"], "y", 3, 0.1, 4), strict=True):
        assert one.feature == other.feature and one.cut == other.cut
        np.testing.assert_allclose(one.value, other.value)


def test_rows_of_one_partition_are_dealt_to_all(spark):
    df = spark.createDataFrame(ROWS, "a double, b double, y double").coalesce(1)
    edges = boosting.bin_edges(df, ["a", "b"])
    blocks = boosting.binned(df, ["a", "b"], "y", edges, 3).glom().collect()
    assert sorted(sum(len(y) for _, y in part) for part in blocks) == [133, 133, 134]
    assert sorted(np.concatenate([y for part in blocks for _, y in part])) == sorted(r[2] for r in ROWS)


def test_only_the_smaller_side_of_a_split_is_summed(spark, monkeypatch):
    summed, added = [], boosting._added

    def seen(data, tree, nodes, starts):
        summed.append(sums := added(data, tree, nodes, starts))
        return sums

    monkeypatch.setattr(boosting, "_added", seen)
    boosting.fit_trees(spark.createDataFrame(ROWS, "a double, b double, y double"), ["a", "b"], "y", 1, 0.1, 4)
    rows = [s[0].sum() / 2 for s in summed]  # each row counts once for each of two inputs
    assert rows[0] == len(ROWS) and len(rows) > 2
    assert all(n <= len(ROWS) / 2 for n in rows[1:])
