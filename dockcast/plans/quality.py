"""Data-quality and occupancy reports over the clean snapshot table and station metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.functions.parsing import month_text, numeric_value
from dockcast.operators.selection import with_previous_bikes
from dockcast.operators.series import add_offsets, day_bucket
from dockcast.model.requests import request_status
from dockcast.plans.run import ForecastRun
from dockcast.session import input_key, store_dir
from dockcast.sources.station_info import latest_station_info, upsert_latest
from dockcast.plans.sql_common import CLASSIFIED_CTE, FEATURES_CTE, NORMALIZED_ID, with_ctes


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change in docked bikes since the station's previous snapshot, for every clean snapshot."""
    run = ForecastRun(spark, root)
    return with_previous_bikes(run.clean).select(
        "station_id", "last_updated", "num_bikes_available", F.col("prev_bikes").cast("int"), "abs_change"
    )


def duplicate_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and conflicting snapshots per station.

    Exact repeats collapse in a first aggregation on (station, time, bikes, docks),
    which combines partially per task, so large groups of copies never meet in
    one task; later steps see one row per distinct snapshot.
    """
    run = ForecastRun(spark, root)
    distinct = run.clean.groupBy(
        "station_id", "last_updated", "num_bikes_available", "num_docks_available"
    ).agg(F.count(F.lit(1)).alias("copies"))
    per_time = distinct.groupBy("station_id", "last_updated").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("pairs")
    )
    return per_time.groupBy("station_id").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        (F.sum("rows") - F.sum("pairs")).cast("bigint").alias("n_repeats"),
        F.count_if(F.col("pairs") > 1).cast("bigint").alias("n_conflicting_times"),
    )


def polling_gaps(spark: SparkSession, root: str, max_gap_seconds: int = 600) -> DataFrame:
    """Holes longer than ``max_gap_seconds`` between consecutive distinct snapshot times."""
    run = ForecastRun(spark, root)
    times = run.clean.select("station_id", "last_updated").distinct()
    d = add_offsets(
        times,
        "station_id",
        [F.col("last_updated").asc()],
        day_bucket("last_updated"),
        {"gap_end": ("last_updated", 1)},
    )
    gaps = d.where(F.col("gap_end").isNotNull()).select(
        "station_id",
        F.col("last_updated").alias("gap_start"),
        "gap_end",
        F.timestamp_diff("SECOND", F.col("last_updated"), F.col("gap_end")).cast("bigint").alias("gap_seconds"),
    )
    return gaps.where(F.col("gap_seconds") > max_gap_seconds)


def station_empty_full_share(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month: rows, empty rows (0 bikes) and full rows (0 free docks)."""
    run = ForecastRun(spark, root)
    return run.clean.groupBy("station_id", month_text("last_updated").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("num_bikes_available") == 0).alias("n_empty"),
        F.count_if(F.col("num_docks_available") == 0).alias("n_full"),
    )


def daily_station_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day: rows and the mean, least and greatest bike count, mean free docks."""
    run = ForecastRun(spark, root)
    return run.clean.groupBy("station_id", F.to_date("last_updated").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("num_bikes_available").alias("avg_bikes"),
        F.min("num_bikes_available").alias("min_bikes"),
        F.max("num_bikes_available").alias("max_bikes"),
        F.avg("num_docks_available").alias("avg_docks"),
    )


def hourly_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Mean bike count per station and UTC hour of day over clean snapshots.

    The mean is computed exactly by a partial-then-final aggregation, which is
    as cheap as any estimate and always within the allowed error.
    """
    run = ForecastRun(spark, root)
    return (
        run.clean.where(F.col("num_bikes_available").isNotNull())
        .groupBy("station_id", F.hour("last_updated").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("num_bikes_available").alias("avg_est"))
    )


def station_bike_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the bike count per station.

    ``percentile_approx`` keeps a mergeable quantile sketch per task and station
    (relative rank error 1/accuracy), so a busy station never gathers its values
    in one place.
    """
    run = ForecastRun(spark, root)
    q = F.percentile_approx("num_bikes_available", [0.1, 0.5, 0.9], 1000)
    per = (
        run.clean.where(F.col("num_bikes_available").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
    )
    return per.select(
        "station_id",
        "n_values",
        F.col("q")[0].cast("int").alias("p10"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p90"),
    )


def distinct_stations_per_month_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per month: rows, and estimates of distinct stations and distinct (station, time) snapshots.

    Theta sketches of 2^14 entries, merged per task, are exact up to that many distinct
    values and within about 1% beyond.
    """
    run = ForecastRun(spark, root)
    rows = run.clean.select("station_id", "last_updated", month_text("last_updated").alias("month"))
    snapshot = F.concat_ws("|", F.col("station_id"), F.col("last_updated").cast("string"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("station_id", 14)).alias("stations_est"),
        F.theta_sketch_estimate(F.theta_sketch_agg(snapshot, 14)).alias("snapshots_est"),
    )


def stations_without_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Stations that report clean snapshots but have no metadata row in any year."""
    run = ForecastRun(spark, root)
    known = run.info.select(F.trim("station_id").alias("station_id")).distinct()
    return (
        run.clean.join(known, "station_id", "left_anti")
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("last_updated").alias("first_seen"),
            F.max("last_updated").alias("last_seen"),
        )
    )


def newest_capacity(info: DataFrame) -> DataFrame:
    """Per station: the largest non-null capacity among rows of its newest info_year."""
    newest = info.groupBy("station_id").agg(F.max("info_year").alias("info_year"))
    return (
        info.join(newest, ["station_id", "info_year"])
        .groupBy("station_id")
        .agg(F.max("capacity").alias("capacity"))
        .where(F.col("capacity").isNotNull())
    )


def station_capacity_check(spark: SparkSession, root: str) -> DataFrame:
    """Docked bikes plus free docks against the newest known capacity, per station."""
    run = ForecastRun(spark, root)
    cap = newest_capacity(run.info)
    total = F.col("num_bikes_available") + F.col("num_docks_available")
    rows = run.clean.where(
        F.col("num_bikes_available").isNotNull() & F.col("num_docks_available").isNotNull()
    ).join(cap, "station_id")
    return rows.groupBy("station_id", "capacity").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(total > F.col("capacity")).alias("n_over"),
        F.count_if(total < F.col("capacity")).alias("n_under"),
        F.max(total).alias("max_total"),
    )


def station_capacity_history(spark: SparkSession, root: str) -> DataFrame:
    """Capacity per station and metadata year, with the previous year's and a change flag."""
    run = ForecastRun(spark, root)
    per_year = run.info.groupBy("station_id", "info_year").agg(
        F.max("capacity").alias("capacity"), F.count(F.lit(1)).alias("n_copies")
    )
    # One row per station and year: a station's window holds only its years.
    w = Window.partitionBy("station_id").orderBy("info_year")
    return per_year.select(
        "station_id",
        "info_year",
        "capacity",
        "n_copies",
        F.lag("info_year").over(w).alias("prev_year"),
        F.lag("capacity").over(w).alias("prev_capacity"),
    ).withColumn(
        "changed",
        F.coalesce(F.col("capacity") != F.col("prev_capacity"), F.lit(False)),
    )


def clean_station_info(info: DataFrame) -> DataFrame:
    """Station metadata with postal codes normalized to five digits, or null when unusable."""
    v = numeric_value("post_code")
    ok = v.isNotNull() & (v == F.floor(v)) & (v >= 0) & (v <= 99999)
    code = F.when(ok, F.lpad(v.cast("bigint").cast("string"), 5, "0"))
    return info.select(
        "station_id",
        "info_year",
        code.alias("post_code"),
        code.isNotNull().alias("post_code_valid"),
        "capacity",
    )


def station_info_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every metadata row with its postal code normalized and a validity flag."""
    return clean_station_info(ForecastRun(spark, root).info)


def station_info_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current metadata per station: its newest year's record (upserted into a keyed table)."""
    run = ForecastRun(spark, root)
    key = input_key(spark, [f"{root}/station_info.parquet"], "latest")
    return upsert_latest(spark, latest_station_info(run.info), store_dir(spark, "station_info_latest", key))


def postal_code_activity(spark: SparkSession, root: str) -> DataFrame:
    """Training-split activity summed per postal code of the stations' 2022 metadata."""
    run = ForecastRun(spark, root)
    codes = (
        clean_station_info(run.info)
        .where((F.col("info_year") == 2022) & F.col("post_code_valid"))
        .groupBy("station_id")
        .agg(F.min("post_code").alias("post_code"))
    )
    return (
        run.activity.join(codes, "station_id", "left")
        .groupBy("post_code")
        .agg(F.count(F.lit(1)).alias("n_stations"), F.sum("activity").cast("bigint").alias("activity"))
    )


def forecast_request_checks(spark: SparkSession, root: str) -> DataFrame:
    """Requests per validation status, and accepted ones with calendar values out of range."""
    run = ForecastRun(spark, root)
    checked = request_status(run.requests, run.dictionary)
    out_of_range = (
        (F.col("hour") < 0) | (F.col("hour") > 23)
        | (F.col("dayofweek") < 0) | (F.col("dayofweek") > 6)
        | (F.col("month") < 1) | (F.col("month") > 12)
    )
    return checked.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.coalesce(out_of_range, F.lit(False))).alias("n_out_of_range"),
    )


SNAPSHOT_CHANGES_SQL = with_ctes(
    CLASSIFIED_CTE,
    """
SELECT station_id, last_updated, num_bikes_available, prev AS prev_bikes,
       CAST(abs(num_bikes_available - prev) AS INTEGER) AS abs_change
FROM (SELECT *, lag(num_bikes_available) OVER (PARTITION BY station_id ORDER BY last_updated,
             num_bikes_available NULLS FIRST, num_docks_available NULLS FIRST) AS prev FROM clean)""",
)

DUPLICATE_SNAPSHOT_REPORT_SQL = with_ctes(
    CLASSIFIED_CTE,
    """
, d AS (
  SELECT station_id, last_updated, num_bikes_available, num_docks_available, count(*) AS copies
  FROM clean GROUP BY ALL
), t AS (
  SELECT station_id, last_updated, sum(copies) AS rows, count(*) AS pairs FROM d GROUP BY ALL
)
SELECT station_id, CAST(sum(rows) AS BIGINT) AS n_rows, CAST(sum(rows) - sum(pairs) AS BIGINT) AS n_repeats,
       CAST(count(*) FILTER (WHERE pairs > 1) AS BIGINT) AS n_conflicting_times
FROM t GROUP BY station_id""",
)

POLLING_GAPS_SQL = with_ctes(
    CLASSIFIED_CTE,
    """
, times AS (SELECT DISTINCT station_id, last_updated FROM clean),
g AS (SELECT station_id, last_updated AS gap_start,
             lead(last_updated) OVER (PARTITION BY station_id ORDER BY last_updated) AS gap_end FROM times)
SELECT station_id, gap_start, gap_end, CAST(epoch(gap_end - gap_start) AS BIGINT) AS gap_seconds
FROM g WHERE gap_end IS NOT NULL AND epoch(gap_end - gap_start) > 600""",
)

STATION_EMPTY_FULL_SHARE_SQL = with_ctes(
    CLASSIFIED_CTE,
    """
SELECT station_id, strftime(last_updated, '%Y-%m') AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE num_bikes_available = 0) AS n_empty,
       count(*) FILTER (WHERE num_docks_available = 0) AS n_full
FROM clean GROUP BY ALL""",
)

DAILY_STATION_OCCUPANCY_SQL = with_ctes(
    CLASSIFIED_CTE,
    """
SELECT station_id, CAST(last_updated AS DATE) AS day, count(*) AS n_rows, avg(num_bikes_available) AS avg_bikes,
       min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes,
       avg(num_docks_available) AS avg_docks
FROM clean GROUP BY ALL""",
)

HOURLY_PROFILE_APPROX_SQL = with_ctes(
    CLASSIFIED_CTE,
    """
SELECT station_id, CAST(hour(last_updated) AS INTEGER) AS hour, count(*) AS n_rows,
       avg(num_bikes_available) AS avg_est
FROM clean WHERE num_bikes_available IS NOT NULL GROUP BY ALL""",
)

STATIONS_WITHOUT_METADATA_SQL = with_ctes(
    CLASSIFIED_CTE,
    """
SELECT station_id, count(*) AS n_rows, min(last_updated) AS first_seen, max(last_updated) AS last_seen
FROM clean WHERE station_id NOT IN (SELECT trim(station_id) FROM station_info) GROUP BY station_id""",
)

_NEWEST_CAPACITY = """
, newest AS (
  SELECT i.station_id, max(i.capacity) AS capacity FROM station_info i
  JOIN (SELECT station_id, max(info_year) AS y FROM station_info GROUP BY station_id) m
    ON i.station_id = m.station_id AND i.info_year = m.y
  GROUP BY i.station_id HAVING max(i.capacity) IS NOT NULL
)"""

STATION_CAPACITY_CHECK_SQL = with_ctes(
    CLASSIFIED_CTE + _NEWEST_CAPACITY,
    """
SELECT c.station_id, n.capacity, count(*) AS n_rows,
       count(*) FILTER (WHERE num_bikes_available + num_docks_available > n.capacity) AS n_over,
       count(*) FILTER (WHERE num_bikes_available + num_docks_available < n.capacity) AS n_under,
       CAST(max(num_bikes_available + num_docks_available) AS INTEGER) AS max_total
FROM clean c JOIN newest n ON c.station_id = n.station_id
WHERE num_bikes_available IS NOT NULL AND num_docks_available IS NOT NULL
GROUP BY c.station_id, n.capacity""",
)

STATION_CAPACITY_HISTORY_SQL = """
WITH y AS (
  SELECT station_id, info_year, max(capacity) AS capacity, count(*) AS n_copies
  FROM station_info GROUP BY ALL
)
SELECT station_id, info_year, capacity, n_copies,
       lag(info_year) OVER w AS prev_year, lag(capacity) OVER w AS prev_capacity,
       coalesce(capacity <> lag(capacity) OVER w, false) AS changed
FROM y WINDOW w AS (PARTITION BY station_id ORDER BY info_year)"""

_CLEAN_INFO = r"""
info_clean AS (
  SELECT station_id, info_year,
         CASE WHEN v IS NOT NULL AND v = floor(v) AND v BETWEEN 0 AND 99999
              THEN lpad(CAST(CAST(v AS BIGINT) AS VARCHAR), 5, '0') END AS post_code, capacity
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(post_code), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN try_cast(trim(post_code) AS DOUBLE) END AS v FROM station_info)
)"""

STATION_INFO_CLEAN_SQL = with_ctes(
    _CLEAN_INFO,
    "SELECT station_id, info_year, post_code, post_code IS NOT NULL AS post_code_valid, capacity FROM info_clean",
)

POSTAL_CODE_ACTIVITY_SQL = with_ctes(
    FEATURES_CTE + "," + _CLEAN_INFO,
    """
, codes AS (
  SELECT station_id, min(post_code) AS post_code FROM info_clean
  WHERE info_year = 2022 AND post_code IS NOT NULL GROUP BY station_id
)
SELECT c.post_code, count(*) AS n_stations, CAST(sum(a.activity) AS BIGINT) AS activity
FROM activity a LEFT JOIN codes c USING (station_id) GROUP BY c.post_code""",
)

FORECAST_REQUEST_CHECKS_SQL = with_ctes(
    FEATURES_CTE,
    """
, checked AS (
  SELECT r.*,
    CASE WHEN r.station_id IS NULL OR r.hour IS NULL OR r.dayofweek IS NULL OR r.month IS NULL
              OR r.weekend IS NULL OR r.num_docks_available IS NULL OR r.lag_1 IS NULL
              OR r.lag_2 IS NULL OR r.lag_3 IS NULL OR r.weekend NOT IN (0, 1) THEN 'invalid_request'
         WHEN """
    + NORMALIZED_ID.replace("station_id", "r.station_id")
    + """ NOT IN (SELECT station_id FROM dictionary)
              OR """
    + NORMALIZED_ID.replace("station_id", "r.station_id")
    + """ IS NULL THEN 'unknown_station'
         ELSE 'ok' END AS status
  FROM forecast_requests r
)
SELECT status, count(*) AS n_requests,
       count(*) FILTER (WHERE coalesce(hour < 0 OR hour > 23 OR dayofweek < 0 OR dayofweek > 6
                                       OR month < 1 OR month > 12, false)) AS n_out_of_range
FROM checked GROUP BY status""",
)
