"""Ingest of raw station status snapshots.

Snapshot files are CSV files named ``<year>_<month>_STATIONS.csv``. Their columns
are bound by the names in each file's header, never by position, because the
feed changed its column order over the years. Ingest types and validates every
line:

* a file whose header lacks one of the required columns is rejected whole;
* a line with a missing station id, a time that is not whole epoch seconds, or
  a malformed count is rejected on its own;
* every other line becomes one clean snapshot, repeats kept.

One pass over the raw text writes both the clean rows and the rejected lines,
which keep their raw text. The written table belongs to the state of its input
files: other jobs read it instead of parsing again, and a changed input gets a
new one. It is partitioned by state and file year, so a job on some years'
clean rows reads only those.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.parsing import (
    epoch_to_wall_time,
    file_name,
    is_null_count,
    normalize_station_id,
    numeric_value,
)
from dockcast.session import input_key, list_names, path_exists, store_dir

SNAPSHOT_SUFFIX = "_STATIONS.csv"
REQUIRED_COLUMNS = ("station_id", "num_bikes_available", "num_docks_available", "last_updated")

# Reject reasons, in the order a row is tested.
MISSING_COLUMN = "missing_column"
NULL_STATION_ID = "null_station_id"
BAD_LAST_UPDATED = "bad_last_updated"
BAD_COUNT = "bad_count"

CLEAN_COLUMNS = (
    "station_id",
    "num_bikes_available",
    "num_docks_available",
    "last_updated",
    "file_id",
    "file_year",
)

CLEAN_SCHEMA = (
    "station_id string, num_bikes_available int, num_docks_available int, "
    "last_updated timestamp_ntz, file_id bigint, file_year int"
)

RAW_COLUMNS = ("raw_station_id", "raw_num_bikes_available", "raw_num_docks_available", "raw_last_updated")
STORED_SCHEMA = (
    "file_id bigint, path string, file_month string, reason string, "
    + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    + ", station_id string, num_bikes_available int, num_docks_available int, last_updated timestamp_ntz, "
    "state string, file_year int"
)
CLEAN, REJECTED = "clean", "rejected"
# Part of the stored table's key: raise it when the rules of this module change.
RULES_VERSION = 1

# Whole seconds of the years 1 to 9999, the range of a timestamp.
FIRST_EPOCH, LAST_EPOCH = -62_135_596_800, 253_402_300_799


def snapshot_files(files: DataFrame) -> DataFrame:
    """Snapshot files of a manifest, with attributes derived from name and header.

    Columns: file_id, path, modified_at, name, file_year, file_month ('YYYY-MM'),
    has_last_updated, has_required_columns.
    """
    name = file_name("path")
    header_names = F.transform(F.split(F.col("header"), ","), lambda x: F.trim(x))
    has_required = F.lit(True)
    for c in REQUIRED_COLUMNS:
        has_required = has_required & F.array_contains(header_names, c)
    return files.where(name.endswith(SNAPSHOT_SUFFIX)).select(
        "file_id",
        "path",
        "modified_at",
        name.alias("name"),
        F.substring(name, 1, 4).try_cast("int").alias("file_year"),
        F.concat(F.substring(name, 1, 4), F.lit("-"), F.substring(name, 6, 2)).alias("file_month"),
        F.array_contains(header_names, "last_updated").alias("has_last_updated"),
        has_required.alias("has_required_columns"),
    )


def classify_rows(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Every raw line of a snapshot file with its typed values and reject reason.

    ``reason`` is null for a clean line; otherwise the first failing rule among
    missing_column, null_station_id, bad_last_updated and bad_count.
    """
    snap = snapshot_files(files)
    rows = raw.join(snap, "file_id")
    # Parse each cell once; the checks below only read the parsed columns.
    parsed = rows.select(
        "file_id",
        "path",
        "file_year",
        "file_month",
        "has_required_columns",
        F.col("station_id").alias("raw_station_id"),
        F.col("num_bikes_available").alias("raw_num_bikes_available"),
        F.col("num_docks_available").alias("raw_num_docks_available"),
        F.col("last_updated").alias("raw_last_updated"),
        normalize_station_id("station_id").alias("station_id"),
        numeric_value("num_bikes_available").alias("_b"),
        numeric_value("num_docks_available").alias("_d"),
        numeric_value("last_updated").alias("_t"),
        is_null_count("num_bikes_available").alias("_b_null"),
        is_null_count("num_docks_available").alias("_d_null"),
    )

    def whole(v: str):
        return F.coalesce((F.col(v) == F.floor(F.col(v))), F.lit(False))

    def count_ok(v: str):
        x = F.col(v)
        return whole(v) & (x >= F.lit(-(2**31))) & (x <= F.lit(2**31 - 1))

    b_ok, d_ok = count_ok("_b"), count_ok("_d")
    t_ok = whole("_t") & F.col("_t").between(FIRST_EPOCH, LAST_EPOCH)
    reason = (
        F.when(~F.col("has_required_columns"), F.lit(MISSING_COLUMN))
        .when(F.col("station_id").isNull(), F.lit(NULL_STATION_ID))
        .when(~t_ok, F.lit(BAD_LAST_UPDATED))
        .when(~(F.col("_b_null") | b_ok) | ~(F.col("_d_null") | d_ok), F.lit(BAD_COUNT))
    )
    return parsed.select(
        "file_id",
        "path",
        "file_year",
        "file_month",
        "raw_station_id",
        "raw_num_bikes_available",
        "raw_num_docks_available",
        "raw_last_updated",
        "station_id",
        F.when(~F.col("_b_null") & b_ok, F.col("_b").cast("int")).alias("num_bikes_available"),
        F.when(~F.col("_d_null") & d_ok, F.col("_d").cast("int")).alias("num_docks_available"),
        F.when(t_ok, epoch_to_wall_time(F.col("_t").cast("bigint"))).alias("last_updated"),
        reason.alias("reason"),
    )


def clean_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def clean_snapshots(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The clean snapshot table: one typed row per valid line, repeats kept.

    Columns: station_id STRING, num_bikes_available INT, num_docks_available INT,
    last_updated TIMESTAMP_NTZ (UTC wall time), file_id BIGINT, file_year INT.
    """
    return clean_from_classified(classify_rows(raw, files))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines with their raw text, file and reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_id",
        "path",
        "reason",
        "raw_station_id",
        "raw_num_bikes_available",
        "raw_num_docks_available",
        "raw_last_updated",
    )


def reject_report(classified: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected rows per (file, reason); a whole-file rejection appears even with no rows.

    Columns: file_id, path, reason, n_rows.
    """
    rows = (
        classified.where(F.col("reason").isNotNull())
        .groupBy("file_id", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    snap = snapshot_files(files)
    rejected_files = snap.where(~F.col("has_required_columns")).select(
        "file_id", "path", F.lit(MISSING_COLUMN).alias("reason")
    )
    whole = rejected_files.join(rows, ["file_id", "reason"], "left").select(
        "file_id", "path", "reason", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
    partial = (
        rows.where(F.col("reason") != MISSING_COLUMN)
        .join(snap.select("file_id", "path"), "file_id")
        .select("file_id", "path", "reason", F.col("n_rows").cast("bigint"))
    )
    return whole.unionByName(partial)


def write_rows(classified: DataFrame, path: str) -> None:
    """Writes clean rows and rejected lines in one pass, partitioned by state and file year."""
    rejected = F.col("reason").isNotNull()
    raw = {c: F.when(rejected, F.col(c)) for c in RAW_COLUMNS}
    state = F.when(rejected, REJECTED).otherwise(CLEAN)
    names = [x.split()[0] for x in STORED_SCHEMA.split(", ")]
    rows = classified.withColumns(raw | {"state": state}).select(*names)
    rows.write.partitionBy("state", "file_year").parquet(path)


def stored_rows(spark: SparkSession, root: str, raw: DataFrame, files: DataFrame) -> DataFrame:
    """Every snapshot line of a table folder as ``classify_rows`` gives it, with its ``state``.

    Parsed once for each state of the input files; raw text is kept for rejected lines only.
    """
    inputs = [f"{root}/bike_status.parquet", f"{root}/status_files.parquet"]
    store = store_dir(spark, "snapshots", input_key(spark, inputs, RULES_VERSION))
    done = [name for name in list_names(spark, store) if path_exists(spark, f"{store}/{name}/_SUCCESS")]
    if not done:
        done = [uuid.uuid4().hex]
        write_rows(classify_rows(raw, files), f"{store}/{done[0]}")
    return spark.read.schema(STORED_SCHEMA).parquet(f"{store}/{done[0]}")
