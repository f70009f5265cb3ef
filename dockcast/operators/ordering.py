"""Global ordering helpers: exact row numbers and top-k, without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_IDX_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_positions(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Adds ``name``: the 0-based index of each row in ``order`` over the whole frame.

    The frame is range-partitioned on ``order`` plus a unique tie-breaker (so even
    many identical rows spread over partitions), sorted within partitions, and
    numbered locally. A table of one row per partition turns the local numbers
    into global ones. Rows tied in ``order`` get distinct, interchangeable numbers.

    The locally numbered rows are checkpointed to reliable storage, so that the
    partition sizes and the rows they number come from the same materialized
    data even when a task is retried.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tb = "_order_tb"
    keyed = df.withColumn(tb, F.monotonically_increasing_id())
    sort_cols = list(order) + [F.col(tb)]
    ranged = (
        keyed.repartitionByRange(n_parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftrightunsigned("_mid", _IDX_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _IDX_BITS))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg((F.max("_local") + 1).alias("_size"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_first"))
    # One row per partition: always small enough to broadcast.
    out = ranged.join(F.broadcast(starts), "_part")
    return out.withColumn(name, (F.col("_first") + F.col("_local")).cast("bigint")).drop(
        tb, "_mid", "_part", "_local", "_first"
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (all if fewer), with ``rank`` from 1.

    ``orderBy().limit()`` plans as a top-k that keeps only n rows per partition;
    the numbering then runs over those n rows alone.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
