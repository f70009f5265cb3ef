"""Delivered snapshot files, kept as they came, with what each delivery changed.

The feed rewrites files it has sent before. Every delivery is read, the newest one of a
path counts, and two versions of a file are compared as bags of lines: neither the order
of lines nor that of columns matters, and a line held twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.operators.series import day_bucket
from dockcast.session import written
from dockcast.sources.csv_files import HEADER_NAMES
from dockcast.sources.snapshots import SNAPSHOT_SUFFIX
from dockcast.sources.tables import RAW_STATUS_COLUMNS

CELL_COLUMNS = tuple(c for c in RAW_STATUS_COLUMNS if c != "file_id")


def snapshot_deliveries(deliveries: DataFrame) -> DataFrame:
    """(delivery_id, path, modified_at, version, newest) of the snapshot files, versions numbered from 1 for each path."""
    of_path = Window.partitionBy("path").orderBy("modified_at", "delivery_id")
    files = deliveries.where(F.col("path").endswith(SNAPSHOT_SUFFIX)).select("delivery_id", "path", "modified_at")
    return files.withColumn("version", F.row_number().over(of_path)).withColumn(
        "newest", F.lead("version").over(of_path).isNull()
    )


def delivered_lines(deliveries: DataFrame) -> DataFrame:
    """(delivery_id, the raw snapshot columns): one row per line below the header that isn't blank.

    Cells stay text and are found by header name; an empty or missing cell is null.
    """
    filled = F.filter("lines", lambda x: F.trim(x) != "")
    files = deliveries.where(F.col("path").endswith(SNAPSHOT_SUFFIX)).select("delivery_id", filled.alias("lines"))
    header = F.regexp_replace(F.get("lines", F.lit(0)), "^\ufeff|\"", "")
    named = files.withColumn("names", F.transform(F.split(header, ","), F.trim))
    width = named.agg(F.max(F.size("names"))).first()[0] or 1
    lines = named.select("delivery_id", "names", F.explode(F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))).alias("line"))
    schema = ", ".join(f"c{i} string" for i in range(max(width, 1)))
    cells = F.from_csv("line", F.lit(schema), {"escape": '"'})
    row = lines.select("delivery_id", "names", F.array(*[cells[f"c{i}"] for i in range(max(width, 1))]).alias("cells"))

    def cell(column: str):
        found = F.get("cells", (F.array_position("names", HEADER_NAMES.get(column, column)) - 1).cast("int"))
        return F.when(found != "", found).alias(column)

    return row.select("delivery_id", *map(cell, CELL_COLUMNS))


def version_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(delivery_id, n_rows, n_added, n_removed) of every delivery that has lines or follows one that had.

    Each line counts once for its own version and once less for the next, so one
    aggregation gives every difference; repeated lines are summed before they move.
    """
    next_of = files.select("path", (F.col("version") - 1).alias("version"), F.col("delivery_id").alias("next_id"))
    following = files.join(next_of, ["path", "version"], "left").select("delivery_id", "next_id")
    own = F.struct(F.col("delivery_id").alias("of"), F.lit(1).alias("now"), F.lit(1).alias("change"))
    later = F.struct(F.col("next_id").alias("of"), F.lit(0).alias("now"), F.lit(-1).alias("change"))
    counted = lines.join(following, "delivery_id").withColumn("count", F.explode(F.array(own, later))).where("count.of is not null")
    bags = counted.groupBy(F.col("count.of").alias("delivery_id"), *CELL_COLUMNS).agg(
        F.sum("count.now").alias("now"), F.sum("count.change").alias("change")
    )
    return bags.groupBy("delivery_id").agg(
        F.sum("now").alias("n_rows"),
        F.sum(F.greatest("change", F.lit(0))).alias("n_added"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("n_removed"),
    )


def running_rows(changes: DataFrame) -> DataFrame:
    """Adds table_rows: the rows of all paths after each delivery, in order of modified_at and delivery_id.

    Totals run within each day, and over one row per day.
    """
    net = F.col("n_added") - F.col("n_removed")
    dated = changes.withColumn("day", day_bucket("modified_at"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("day").agg(F.sum(net).alias("net")).select("day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("day").orderBy("modified_at", "delivery_id").rowsBetween(Window.unboundedPreceding, 0)
    return dated.withColumn("today", F.sum(net).over(so_far)).join(days, "day").withColumn("table_rows", F.col("before") + F.col("today"))


def replay_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Writes the raw snapshot table as it is after the last delivery; returns it and the report.

    ``deliveries`` holds delivery_id, path, modified_at and the file's ``lines``. The report
    has a row per delivery: delivery_id, path, version, n_rows, n_added, n_removed, table_rows.
    """
    files = written(snapshot_deliveries(deliveries), "deliveries")
    lines = written(delivered_lines(deliveries), "delivered_lines")
    current = lines.join(files.where("newest").select("delivery_id", "path"), "delivery_id")
    table = written(current.select("path", *CELL_COLUMNS), "raw_snapshots")
    counts = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_added", "n_removed")}
    changes = files.join(version_changes(files, lines), "delivery_id", "left").select("delivery_id", "path", "modified_at", "version", *counts.values())
    return table, running_rows(changes).select("delivery_id", "path", "version", *counts, "table_rows")
