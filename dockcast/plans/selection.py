"""Jobs that measure station activity and choose the stations to model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.operators import selection as sel
from dockcast.operators.series import add_offsets, day_bucket
from dockcast.plans.run import ForecastRun
from dockcast.plans.sql_common import FEATURES_CTE, with_ctes


def station_activity(spark: SparkSession, root: str) -> DataFrame:
    """Total absolute change in docked bikes per station over the training split."""
    return ForecastRun(spark, root).activity


def top_active_stations(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most active stations of the training split, most active first."""
    return ForecastRun(spark, root).top_stations


def stations_by_postal_code(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose 2022 metadata carries postal code 08005, compared as numbers."""
    run = ForecastRun(spark, root)
    return sel.stations_by_postal_code(run.info, "08005", 2022)


def select_stations(spark: SparkSession, root: str) -> DataFrame:
    """The stations to model (no postal code given: the most active ones)."""
    return ForecastRun(spark, root).stations


def selected_station_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Clean snapshots of any year for the selected stations."""
    run = ForecastRun(spark, root)
    return sel.restrict_to_stations(run.clean, run.stations)


def nth_selected_station(spark: SparkSession, root: str) -> DataFrame:
    """The selected station at zero-based position 1."""
    run = ForecastRun(spark, root)
    return sel.nth_station(run.stations, run.cfg.trace_index)


def top_active_stations_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active stations of each calendar year of clean snapshots.

    Each year's series is taken on its own: changes are measured between
    consecutive rows of the same year.
    """
    run = ForecastRun(spark, root)
    rows = run.clean.withColumn("year", F.year("last_updated"))
    # Keying the series by (station, year) keeps consecutive rows within a year.
    keyed = rows.withColumn("_series", F.concat_ws("|", F.col("year").cast("string"), "station_id"))
    changes = add_offsets(
        keyed,
        "_series",
        sel.series_order(),
        day_bucket("last_updated"),
        {"prev_bikes": ("num_bikes_available", -1)},
    ).withColumn("abs_change", F.abs(F.col("num_bikes_available") - F.col("prev_bikes")))
    act = changes.groupBy("year", "station_id").agg(
        F.coalesce(F.sum("abs_change"), F.lit(0)).cast("bigint").alias("activity")
    )
    w = Window.partitionBy("year").orderBy(F.col("activity").desc(), F.col("station_id").asc())
    # One partition per year; a year holds one row per station, a bounded set.
    return (
        act.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 10)
        .select(F.col("year").cast("int"), "rank", "station_id", "activity")
    )


STATION_ACTIVITY_SQL = with_ctes(FEATURES_CTE, "SELECT station_id, activity FROM activity")

TOP_ACTIVE_STATIONS_SQL = with_ctes(FEATURES_CTE, "SELECT station_id, activity, rank FROM top_stations")

SELECT_STATIONS_SQL = with_ctes(FEATURES_CTE, "SELECT station_id, rank FROM top_stations")

STATIONS_BY_POSTAL_CODE_SQL = """
SELECT station_id, CAST(row_number() OVER (ORDER BY station_id) AS INTEGER) AS rank
FROM (
  SELECT DISTINCT station_id FROM station_info
  WHERE info_year = 2022
    AND regexp_full_match(trim(post_code), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND try_cast(trim(post_code) AS DOUBLE) = 8005
)"""

SELECTED_STATION_SNAPSHOTS_SQL = with_ctes(
    FEATURES_CTE, "SELECT * FROM clean WHERE station_id IN (SELECT station_id FROM top_stations)"
)

NTH_SELECTED_STATION_SQL = with_ctes(FEATURES_CTE, "SELECT station_id, rank FROM top_stations WHERE rank = 2")

TOP_ACTIVE_STATIONS_BY_YEAR_SQL = with_ctes(
    FEATURES_CTE,
    """
, yearly AS (
  SELECT year(last_updated) AS year, station_id,
         abs(num_bikes_available - lag(num_bikes_available) OVER (
           PARTITION BY year(last_updated), station_id ORDER BY last_updated,
           num_bikes_available NULLS FIRST, num_docks_available NULLS FIRST)) AS d
  FROM clean
), act AS (
  SELECT year, station_id, CAST(coalesce(sum(d), 0) AS BIGINT) AS activity FROM yearly GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, rank, station_id, activity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY activity DESC, station_id) AS INTEGER) AS rank
  FROM act
) WHERE rank <= 10""",
)
