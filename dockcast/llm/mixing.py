"""Mixing sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.llm.common import documents, map_texts, materialize
from dockcast.operators.ordering import global_positions

#: Right shifts of a 60-bit hash: two histograms of 4,096 buckets, then single hash values.
LEVELS = (48, 36, 0)


def draw(doc_id: str = "doc_id") -> Column:
    """A document's fixed place between 0 and 2^60, by its id alone."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 4)


def word_sizes(docs: DataFrame, source: str = "source") -> DataFrame:
    """(doc_id, source, size, draw) with the number of words of each whole text."""
    slim = docs.select("doc_id", F.col(source).alias("source"), "text")
    sized = map_texts(slim, ["doc_id", "source"], "size bigint", lambda texts: [pa.array([len(t.split()) for t in texts], pa.int64())])
    return sized.withColumn("draw", draw())


def source_targets(sized: DataFrame, weights: Sequence[int], share: float, max_repeats: int) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt by weight.

    Sources in code point order (null last) take ``weights`` in turn. No target is
    above ``max_repeats`` times its source; what is cut off goes to the others by
    weight. That is one common level times weight, found by a few small sums.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = global_positions(totals, [F.col("source").asc_nulls_last()], "place")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    table = materialize(
        placed.select("source", "source_size", turn.cast("double").alias("w"), (max_repeats * F.col("source_size")).cast("double").alias("most")), "mixing"
    )
    budget = share * float(table.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("most") <= level * F.col("w")
        n, taken, open_weight = table.agg(
            F.coalesce(F.sum(full.cast("int")), F.lit(0)), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("w")))
        ).first()
        if n == capped or not open_weight:
            break
        capped, level = n, (budget - (taken or 0.0)) / open_weight
    return table.select("source", "source_size", F.least("most", level * F.col("w")).alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to ``targets`` each source's whole repeats (``passes``) and the ``limit`` below
    which a document's draw earns it one more.

    The words left after whole repeats are met by a histogram of words over the top
    bits of the draw; only documents of the bucket in which the sum crosses the rest
    are looked at again, by finer bits. The crossing document is taken if that comes nearer.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes.cast("bigint"))
    # ``bucket`` is where the sum crosses; ``below`` are the words of the draws before it.
    cut = plan.select(
        F.col("source").alias("of"),
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest"),
        F.lit(0).cast("bigint").alias("bucket"),
        F.lit(0).cast("bigint").alias("below"),
    )
    above = 60
    for shift in LEVELS:
        inside = sized.join(
            cut, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("draw", above) == F.col("bucket"))
        )
        sums = inside.groupBy("of", "rest", "below", F.shiftright("draw", shift).alias("next")).agg(F.sum("size").alias("words"))
        upto = F.col("below") + F.sum("words").over(Window.partitionBy("of").orderBy("next"))
        crossing = sums.withColumn("upto", upto).where("upto > rest").groupBy("of", "rest").agg(F.min_by(F.struct("next", "upto", "words"), "next").alias("c"))
        cut = materialize(
            crossing.select("of", "rest", F.col("c.next").alias("bucket"), (F.col("c.upto") - F.col("c.words")).alias("below"), F.col("c.upto").alias("upto")),
            "mixing",
        )
        above = shift
    nearer = F.col("upto") - F.col("rest") < F.col("rest") - F.col("below")
    limits = cut.select("of", (F.col("bucket") + F.when(nearer, 1).otherwise(0)).alias("limit"))
    return materialize(
        plan.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").select(
            F.col("source").alias("of"), "source_size", "target", "passes", F.coalesce("limit", F.lit(0)).alias("limit")
        ),
        "mixing",
    )


def plan_mix(sized: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """One row per source: of, source_size, target, passes and limit."""
    return thresholds(sized, source_targets(sized, weights, share, max_repeats))


def copies() -> Column:
    """How often the mix takes a document, given its draw and its source's plan."""
    return F.col("passes") + (F.col("draw") < F.col("limit")).cast("bigint")


def mix(docs: DataFrame, source: str = "source", **settings) -> DataFrame:
    """The mixed documents: every column of ``docs``, each row as often as the mix takes it.

    Reruns give the same rows. Documents without words go with their draw; null
    sources form one source; rows that repeat a doc_id are taken or left together.
    """
    plan = plan_mix(materialize(word_sizes(docs, source), "mixing"), **settings)
    names = docs.columns
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(source).alias("source"), draw().alias("draw"))
    taken = whole.join(plan, F.col("source").eqNullSafe(F.col("of")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), copies().cast("int")))).select(*[F.col(f"row.`{c}`") for c in names])


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 3, 1, 2 takes."""
    sized = materialize(word_sizes(documents(spark, root)), "mixing")
    plan = plan_mix(sized)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken")
    )
