"""Near-duplicate embedding vectors by k-means cells and blocked cosine products."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import materialize
from dockcast.llm.components import connected_components

SAMPLE = 20_000  # vectors that the cells are fitted on, at most
PER_CELL = 5_000  # vectors that a cell should hold
MAX_CELLS = 1_024
BLOCK = 2_048  # rows of one side of a product


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision and without overflow."""
    x = np.asarray(x, np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Unit centres of ``k`` cells of the unit rows ``x``."""
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        cell = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 1e-9, sums / np.maximum(norm, 1e-9), centres)
    return centres


def cells_near(x: np.ndarray, centres: np.ndarray, reach: float) -> list[np.ndarray]:
    """For each unit row its own cell, then the cells whose border lies within ``reach``."""
    product = x @ centres.T
    own = product.argmax(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    to_border = (product[np.arange(len(x)), own][:, None] - product) / between[own]
    near = to_border <= reach
    near[np.arange(len(x)), own] = False
    return [np.r_[c, np.flatnonzero(row)].astype(np.int32) for c, row in zip(own, near)]


def block_links(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """(id, links, root) of the rows that link within one pair of blocks of a cell.

    A pair counts if one of both has its home here. If both cells see it, only the
    lower numbered one counts it. ``root`` is the smallest id connected in this block.
    """
    out = {"id": np.empty(0, np.int64), "links": np.empty(0, np.int64), "root": np.empty(0, np.int64)}
    cell, low, high = (int(group[c].iloc[0]) for c in ("cell", "low", "high"))
    a = group[group["block"] == low]
    b = a if low == high else group[group["block"] == high]
    if not len(a) or not len(b):
        return pd.DataFrame(out)
    xa, xb = (unit(np.stack(g["embedding"].to_numpy())) for g in (a, b))
    i, j = np.nonzero(xa @ xb.T >= threshold)
    if low == high:
        i, j = i[i < j], j[i < j]
    home_a, home_b = a["home"].to_numpy()[i], b["home"].to_numpy()[j]
    near_a, near_b = a["cells"].to_numpy(), b["cells"].to_numpy()
    use = (home_a == cell) | (home_b == cell)
    for k in np.flatnonzero(use & (home_a != home_b)):
        other, seen_by = (home_b[k], near_a[i[k]]) if home_a[k] == cell else (home_a[k], near_b[j[k]])
        use[k] = cell < other or other not in seen_by
    i, j = i[use], j[use]
    ids_a, ids_b = a["id"].to_numpy()[i], b["id"].to_numpy()[j]
    ids, at = np.unique(np.r_[ids_a, ids_b], return_inverse=True)
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, at, np.r_[b["n"].to_numpy()[j], a["n"].to_numpy()[i]])
    u, v, root = at[: len(i)], at[len(i) :], np.arange(len(ids))
    while True:
        low_root = np.minimum(root[u], root[v])
        new = root.copy()
        np.minimum.at(new, u, low_root)
        np.minimum.at(new, v, low_root)
        if (new == root).all():
            return pd.DataFrame({"id": ids, "links": links, "root": ids[root]})
        root = new


def near_vectors(table: DataFrame, threshold: float = 0.93) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (first of its component).

    Vectors link if their labels are equal and their cosine is at least ``threshold``.
    Null labels and vectors that are null, zero or hold null or non-finite components
    link with nothing. Equal vectors of a label are compared once. Cells are fitted on
    at most 20,000 vectors; every vector is compared in its own cell and in those whose
    border is near, which finds all but a few in a thousand links.
    """
    spark = table.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = table.select("vec_id", "label", "embedding")
    valid = rows.where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    classes = materialize(
        valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).where("id is not null"), "vectors"
    )
    total = classes.count()
    widths = {r[0]: r[1] for r in classes.groupBy(F.size("embedding")).count().orderBy(F.desc("count")).limit(1).collect()}
    width = next(iter(widths), 1)
    part = min(1.0, SAMPLE / max(total, 1))
    drawn = classes.where(F.size("embedding") == width).where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < part * (1 << 20))
    sample = [r[0] for r in drawn.select("embedding").limit(2 * SAMPLE).collect()]
    k = max(1, min(MAX_CELLS, total // PER_CELL, len(sample) // 10))
    centres = spherical_kmeans(unit(np.array(sample)), k) if sample else np.ones((1, width))
    # A near vector differs in some direction; along a border's normal that is mostly small.
    reach = min(math.sqrt(max(0.0, 1 - threshold**2)), 3.5 * math.sqrt(max(0.0, 2 - 2 * threshold) / width))

    @F.pandas_udf("array<int>")
    def cells(embedding: pd.Series) -> pd.Series:
        found = [np.zeros(1, np.int32)] * len(embedding)
        fitting = np.flatnonzero(embedding.map(len) == width)
        if len(fitting):
            for at, c in zip(fitting, cells_near(unit(np.stack(embedding.iloc[fitting].to_numpy())), centres, reach)):
                found[at] = c
        return pd.Series(found)

    placed = materialize(classes.withColumn("cells", cells("embedding")).withColumn("home", F.element_at("cells", 1)), "vectors")
    key = ["label", "width", "cell"]
    members = placed.withColumn("width", F.size("embedding")).withColumn("cell", F.explode("cells"))
    blocks = members.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = dealt.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = materialize(
        paired.groupBy(*key, "low", "high").applyInPandas(lambda g: block_links(g, threshold), "id bigint, links bigint, root bigint"), "vectors"
    )
    groups = connected_components(found.select("id", "root")).withColumnRenamed("id", "of")
    links = found.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    judged = (
        placed.select(F.col("label").alias("l"), F.col("embedding").alias("e"), "id", "n")
        .join(links, F.col("id") == F.col("linked"), "left")
        .join(groups, F.col("id") == F.col("of"), "left")
        .select("l", "e", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    out = rows.join(judged, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table within each label."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
