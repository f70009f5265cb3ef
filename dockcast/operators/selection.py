"""Splits of the snapshot history and selection of the stations to model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.config import DEFAULT, ForecastConfig
from dockcast.functions.parsing import numeric_value
from dockcast.operators.ordering import top_n
from dockcast.operators.series import add_offsets, day_bucket
from dockcast.sources.snapshots import snapshot_files


def series_order() -> list[Column]:
    """Order of a station's snapshots: time, then bike count, then dock count, nulls first."""
    return [
        F.col("last_updated").asc_nulls_first(),
        F.col("num_bikes_available").asc_nulls_first(),
        F.col("num_docks_available").asc_nulls_first(),
    ]


def files_with_year(files: DataFrame, years: Sequence[str]) -> DataFrame:
    """Snapshot files whose file name (not folder) contains one of ``years``."""
    snap = snapshot_files(files)
    cond = F.lit(False)
    for y in years:
        cond = cond | F.col("name").contains(str(y))
    return files.join(snap.where(cond).select("file_id"), "file_id", "left_semi")


def split_file_table(files: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """One row per (snapshot file, split) for the 'train' and 'test' splits."""
    train = files_with_year(files, cfg.train_years).select(
        "file_id", "path", F.lit("train").alias("split")
    )
    test = files_with_year(files, cfg.test_years).select(
        "file_id", "path", F.lit("test").alias("split")
    )
    return train.unionByName(test)


def in_time_range(df: DataFrame, start: datetime, end: datetime, col: str = "last_updated") -> DataFrame:
    """Rows with ``start <= col < end`` (half-open; wall-clock literals)."""
    t = F.col(col)
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return df.where((t >= lo) & (t < hi))


def rows_of_years(clean: DataFrame, files: DataFrame, years: Sequence[str]) -> DataFrame:
    """Clean snapshots of the files named for ``years``.

    The files' leading years, a handful, prune the partitions of the clean table.
    """
    chosen = snapshot_files(files_with_year(files, years)).select("file_id", "file_year")
    leading = [r[0] for r in chosen.select("file_year").distinct().collect()]
    known = F.col("file_year").isin([y for y in leading if y is not None])
    pruned = clean.where(known | F.col("file_year").isNull() if None in leading else known)
    return pruned.join(chosen.select("file_id"), "file_id", "left_semi")


def training_split(clean: DataFrame, files: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Clean snapshots of the training files (no time check)."""
    return rows_of_years(clean, files, cfg.train_years)


def test_split(clean: DataFrame, files: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Clean snapshots of the test files within the test period."""
    return in_time_range(rows_of_years(clean, files, cfg.test_years), cfg.test_start, cfg.test_end)


def with_previous_bikes(snapshots: DataFrame) -> DataFrame:
    """Adds prev_bikes (bike count of the station's previous row) and abs_change."""
    d = add_offsets(
        snapshots,
        "station_id",
        series_order(),
        day_bucket("last_updated"),
        {"prev_bikes": ("num_bikes_available", -1)},
    )
    return d.withColumn(
        "abs_change", F.abs(F.col("num_bikes_available") - F.col("prev_bikes")).cast("int")
    )


def station_activity(snapshots: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum of absolute bike changes between consecutive rows, per station (0 if none).

    The aggregation is partial per task before the shuffle, so a busy station
    costs one small row per task, not a hot reducer.
    """
    changes = with_previous_bikes(snapshots)
    return changes.groupBy(*extra_keys, "station_id").agg(
        F.coalesce(F.sum("abs_change"), F.lit(0)).cast("bigint").alias("activity")
    )


def top_active_stations(activity: DataFrame, n: int = DEFAULT.n_stations) -> DataFrame:
    """The n most active stations, ties by station id as text; rank from 1."""
    order = [F.col("activity").desc(), F.col("station_id").asc()]
    return top_n(activity, order, n).select("station_id", "activity", "rank")


def stations_by_postal_code(info: DataFrame, code: str = "08005", year: int = 2022) -> DataFrame:
    """Distinct stations whose metadata of ``year`` carries ``code``, compared as numbers.

    Each row's postal code is parsed on its own, so a malformed code loses only
    its row. Ranked from 1 in string order of station id.
    """
    target = float(code)
    matches = (
        info.where((F.col("info_year") == year) & (numeric_value("post_code") == F.lit(target)))
        .select("station_id")
        .distinct()
    )
    # Stations sharing one postal code are few; numbering them needs no partitioning.
    return matches.withColumn(
        "rank", F.row_number().over(Window.orderBy("station_id")).cast("int")
    ).select("station_id", "rank")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raises ValueError when ``df`` has no rows; otherwise returns it unchanged."""
    if df.isEmpty():
        raise ValueError(f"no rows: {what}")
    return df


def restrict_to_stations(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Snapshots of the given stations (a semi join)."""
    return snapshots.join(
        stations.select("station_id"), "station_id", "left_semi"
    )


def nth_station(stations: DataFrame, index: int = 1) -> DataFrame:
    """The station at zero-based position ``index`` of a ranked selection; empty if too short."""
    return stations.where(F.col("rank") == index + 1).select("station_id", "rank")
