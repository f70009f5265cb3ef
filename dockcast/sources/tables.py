"""Readers for the tables the jobs consume, one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_STATUS_COLUMNS = (
    "file_id",
    "station_id",
    "num_bikes_available",
    "num_bikes_mechanical",
    "num_bikes_ebike",
    "num_docks_available",
    "last_reported",
    "is_charging_station",
    "status",
    "is_installed",
    "is_renting",
    "is_returning",
    "last_updated",
    "ttl",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def raw_status(spark: SparkSession, root: str) -> DataFrame:
    """Raw snapshot lines: every CSV cell as text, with the id of the file it came from."""
    return read_table(spark, root, "bike_status")


def status_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of snapshot and metadata files: id, path, header line, size, modification time."""
    return read_table(spark, root, "status_files")


def station_info(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_info")


def forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_requests")


def tuning_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tuning_grid")
