"""What was known of a key at given moments: its latest rows up to then.

Like the offsets of :mod:`dockcast.operators.series`, the lookup is cut by day, so that
a busy station is not one task. Moments are sorted among the rows of their own day. What
came before that day is carried on from day to day, from the few latest rows of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.operators.series import day_bucket


def _earlier(column: str, over, n: int) -> Column:
    """The ``n`` latest values of ``column`` before the row that aren't null, latest first."""
    found = [F.expr(f"lag({column}, {k}) IGNORE NULLS").over(over) for k in range(1, n + 1)]
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def latest_rows(moments: DataFrame, rows: DataFrame, key: str, time: str, ties: Sequence[str], n: int) -> DataFrame:
    """Adds ``latest``: up to ``n`` rows of ``rows`` with the moment's ``key`` and a ``time`` no later.

    ``moments`` holds ``key`` and ``moment``; its other columns are dropped and repeats
    merged. ``latest`` is an array of structs of ``time`` and ``ties``, latest first; rows of
    one time are ordered by ``ties``, nulls first. Keys and moments that are null find nothing
    and are left out.
    """
    asked = moments.select(key, "moment").where(F.col(key).isNotNull() & F.col("moment").isNotNull()).distinct()
    stored = rows.join(asked.select(key).distinct(), key, "left_semi").select(key, F.struct(time, *ties).alias("seen"))
    stored = stored.withColumn("moment", F.col(f"seen.{time}")).withColumn("day", day_bucket("moment"))
    events = stored.unionByName(asked.withColumn("day", day_bucket("moment")), allowMissingColumns=True)
    # Of a moment's equals, stored rows come first: structs sort nulls first, so ask with a flag.
    order = [F.col("moment"), F.col("seen").isNull(), F.col("seen")]
    same_day = events.withColumn("today", _earlier("seen", Window.partitionBy(key, "day").orderBy(*order), n))
    same_day = same_day.where(F.col("seen").isNull()).select(key, "moment", "day", "today")

    from_last = Window.partitionBy(key, "day").orderBy(F.col("seen").desc())
    ends = stored.withColumn("_place", F.row_number().over(from_last)).where(F.col("_place") <= n)
    ends = ends.groupBy(key, "day").agg(F.sort_array(F.collect_list("seen"), asc=False).alias("ending"))
    days = asked.select(key, day_bucket("moment").alias("day")).distinct().join(ends, [key, "day"], "full")
    # One row per key and day: bounded by the length of the history, not by its rows.
    before = F.flatten(_earlier("ending", Window.partitionBy(key).orderBy("day"), n))
    carried = days.select(key, "day", before.alias("before"))
    found = same_day.join(carried, [key, "day"])
    return found.select(key, "moment", F.slice(F.concat("today", "before"), 1, n).alias("latest"))
