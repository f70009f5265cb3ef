"""Station metadata: the newest record per station, kept in a table keyed by station id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.session import list_names, path_exists

LATEST_COLUMNS = ("station_id", "info_year", "n_copies", "name", "lat", "lon", "capacity")


def latest_station_info(info: DataFrame) -> DataFrame:
    """One row per station from its newest info_year; n_copies counts that year's rows.

    When copies of the newest year differ, the smallest (name, lat, lon,
    capacity) is kept, so the choice is reproducible.
    """
    per_year = info.groupBy("station_id", "info_year").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(F.struct("name", "lat", "lon", "capacity")).alias("rec"),
    )
    # A station's window holds one row per metadata year, a small set.
    w = Window.partitionBy("station_id").orderBy(F.col("info_year").desc())
    return (
        per_year.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(
            "station_id",
            "info_year",
            F.col("n_copies").cast("bigint"),
            "rec.name",
            "rec.lat",
            "rec.lon",
            "rec.capacity",
        )
    )


def _versions(spark: SparkSession, path: str) -> list[int]:
    found = [d for d in list_names(spark, path) if d.startswith("v=") and d[2:].isdigit()]
    return sorted(int(d[2:]) for d in found if path_exists(spark, f"{path}/{d}/_SUCCESS"))


def upsert_latest(
    spark: SparkSession, updates: DataFrame, path: str
) -> DataFrame:
    """Merges ``updates`` into the keyed table of current metadata and returns the new version.

    A row replaces the stored row of its station when its info_year is at least
    as new. Each merge writes a new version folder (``v=N``) next to the old
    ones, so readers of an older version are never disturbed.
    """
    versions = _versions(spark, path)
    merged = updates.select(*LATEST_COLUMNS).withColumn("_src", F.lit(1))
    if versions:
        current = spark.read.parquet(f"{path}/v={versions[-1]}").select(*LATEST_COLUMNS)
        merged = merged.unionByName(current.withColumn("_src", F.lit(0)))
    w = Window.partitionBy("station_id").orderBy(F.col("info_year").desc(), F.col("_src").desc())
    out = merged.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(*LATEST_COLUMNS)
    target = f"{path}/v={(versions[-1] + 1) if versions else 0}"
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*LATEST_COLUMNS)
