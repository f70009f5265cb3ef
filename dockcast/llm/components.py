"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.common import materialize


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Hangs each node's neighbours under the smallest of them and the node itself.

    ``links`` holds (u, v). Upward, only neighbours above u move; else v < u for
    every link, and u moves along with them. The minimum is a partial aggregation,
    and the join back to the links can be split by the planner, so hubs are safe.
    """
    low = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = links.join(low, "u")
    if upward:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    below = moved.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return below.union(low.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of the two bigint columns of ``links``.

    ``component`` is the smallest id reachable. Each pass hangs nodes under smaller
    ones and never adds links; it ends when a pass changes nothing. Every pass is
    written to shared storage. Links from a node to itself and nulls are ignored.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    now = materialize(pairs.distinct(), "components")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        now = materialize(_star(_star(both, upward=True), upward=False), "components")
    roots = now.select(F.col("v").alias("id")).distinct()
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        roots.select("id", F.col("id").alias("component"))
    )
