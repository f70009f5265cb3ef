"""Links and groups equal products of all pairs, up to the documented recall."""

from __future__ import annotations

import numpy as np

from dockcast.llm import vectors

SCHEMA = "vec_id bigint, label int, embedding array<float>, id int, cell int, home int"


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(60, 32))
    x = (centres[draw.integers(0, 60, 3000)] + 0.3 * draw.normal(size=(3000, 32))).astype(np.float32)
    x[2500:2600] = x[0]
    label = draw.integers(0, 3, 3000)
    label[2500:2600] = label[0]
    rows = [(i, int(k), v.tolist(), 1, 1, 1) for i, (k, v) in enumerate(zip(label, x))]
    found = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    u = vectors.unit(x)
    near = (u @ u.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = near.sum(axis=1)
    got = np.array([found[i]["n_links"] for i in range(3000)])
    assert (got <= links).all() and got.sum() >= 0.99 * links.sum()
    root = np.arange(3000)
    while True:
        new = np.minimum(root, np.where(near, root, 3000).min(axis=1))
        if (new == root).all():
            break
        root = new
    assert np.mean([found[i]["component_id"] == root[i] for i in range(3000)]) >= 0.99
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_cells_lose_few_links():
    draw = np.random.default_rng(4)
    x = vectors.unit(draw.normal(size=(4000, 32)))
    near = vectors.unit(x + 0.06 * draw.normal(size=x.shape))
    centres = vectors.spherical_kmeans(x, 40)
    own = [set(c.tolist()) for c in vectors.cells_near(x, centres, 0.25)]
    home = [c[0] for c in vectors.cells_near(near, centres, 0.25)]
    assert np.mean([h in o for h, o in zip(home, own)]) >= 0.99


def test_odd_vectors_link_with_nothing(spark):
    rows = [
        (1, 1, [1.0, 0.0]), (2, 1, [2.0, 0.0]), (3, 1, None), (4, 1, [0.0, 0.0]), (5, 1, [float("nan"), 1.0]), (6, 1, [float("inf"), 1.0]),
        (7, None, [1.0, 0.0]), (8, 2, [1.0, 0.0]), (9, 1, [None, 1.0]), (10, 1, []), (11, 1, [1.0, 0.0, 0.0]), (2, 1, [2.0, 0.0]), (12, 1, [3e38, 0.0]),
    ]
    table = spark.createDataFrame([(*r, 1, 1, 1) for r in rows], SCHEMA)
    found = sorted((r["vec_id"], r["component_id"]) for r in vectors.near_vectors(table).collect())
    assert found == sorted((i, 1 if i in (1, 2, 12) else i) for i, *_ in rows)
    assert vectors.near_vectors(table.where("false")).count() == 0
