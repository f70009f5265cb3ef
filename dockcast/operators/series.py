"""Row-offset lookups (lag and lead) over per-key ordered series, without skew.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. Station
histories are very uneven (one station can hold a large share of all rows), so
that window would put the busiest station in a single task.

Instead the series of each key is cut into buckets (by default one UTC day of
its time column), and the window runs per (key, bucket). Rows near a bucket
edge need neighbours from adjacent buckets; those are found from the *edge rows*
alone: the first and last ``m`` rows of every bucket, where ``m`` is the
largest offset. Any row whose offset neighbour lies in another bucket finds it
among the edge rows, and the edge rows of one key are consecutive in series
order around every bucket boundary. The edge rows number at most ``2 m`` per
bucket, so the per-key window over them is bounded by the key's time span, not
by its row count. The corrections are gathered into one small array per bucket
and joined back on (key, bucket), the partitioning the main window already has.

The same bucket table yields each row's exact 0-based position in its series
(running count of earlier buckets plus the row number within the bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
RN = "_rn"
CNT = "_cnt"


def day_bucket(ts: str = "last_updated") -> Column:
    """Default bucket: the UTC date of a wall-clock time column."""
    return F.to_date(F.col(ts))


def add_offsets(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    bucket: Column,
    offsets: dict[str, tuple[str, int]],
    *,
    position: str | None = None,
) -> DataFrame:
    """Adds one column per entry of ``offsets``: ``name -> (value_column, k)``.

    The new column holds ``value_column`` of the row ``k`` places later in the
    key's series (``k < 0`` looks back, like ``lag(-k)``; ``k > 0`` looks ahead,
    like ``lead(k)``), or null when there is no such row. ``order`` must order
    rows within a key; rows it ties are interchangeable. ``bucket`` must be
    monotone in ``order`` (e.g. the day of the leading time column).

    With ``position`` set, also adds the row's 0-based index in its series.
    Helper columns are dropped from the result.
    """
    if not offsets and position is None:
        return df
    m = max([abs(k) for _, k in offsets.values()] + [1])
    value_cols = sorted({c for c, _ in offsets.values()})

    d = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    w_all = Window.partitionBy(key, BUCKET)
    d = d.withColumn(RN, F.row_number().over(w)).withColumn(CNT, F.count(F.lit(1)).over(w_all))
    for name, (c, k) in offsets.items():
        f = F.lag(c, -k) if k < 0 else F.lead(c, k)
        d = d.withColumn(name, f.over(w))

    # Edge rows: first and last m rows of every bucket, in series order per key.
    edges = d.where((F.col(RN) <= m) | (F.col(RN) > F.col(CNT) - m)).select(
        key, BUCKET, RN, CNT, *value_cols
    )
    we = Window.partitionBy(key).orderBy(BUCKET, RN)
    fix_exprs = []
    needs_fix = F.lit(False)
    for name, (c, k) in offsets.items():
        f = F.lag(c, -k) if k < 0 else F.lead(c, k)
        edges = edges.withColumn(name, f.over(we))
        fix_exprs.append(F.col(name))
        crosses = (F.col(RN) <= -k) if k < 0 else (F.col(RN) > F.col(CNT) - k)
        needs_fix = needs_fix | crosses
    per_bucket = []
    if offsets:
        fixes = (
            edges.where(needs_fix)
            .groupBy(key, BUCKET)
            .agg(F.collect_list(F.struct(F.col(RN).alias("rn"), *fix_exprs)).alias("_fix"))
        )
        per_bucket.append(fixes)
    if position is not None:
        wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        starts = (
            d.where(F.col(RN) == 1)
            .select(key, BUCKET, CNT)
            .withColumn("_start", F.coalesce(F.sum(CNT).over(wb), F.lit(0)).cast("bigint"))
            .select(key, BUCKET, "_start")
        )
        per_bucket.append(starts)
    table = per_bucket[0]
    for extra in per_bucket[1:]:
        table = table.join(extra, [key, BUCKET], "full")

    out = d.join(table, [key, BUCKET], "left")
    for name, (c, k) in offsets.items():
        crosses = (F.col(RN) <= -k) if k < 0 else (F.col(RN) > F.col(CNT) - k)
        hit = F.element_at(F.filter(F.col("_fix"), lambda x: x["rn"] == F.col(RN)), 1)
        out = out.withColumn(name, F.when(crosses, hit[name]).otherwise(F.col(name)))
    if position is not None:
        out = out.withColumn(position, F.col("_start") + F.col(RN) - 1)
    drop = [BUCKET, RN, CNT] + (["_fix"] if offsets else []) + (["_start"] if position else [])
    return out.drop(*drop)
