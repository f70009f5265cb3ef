"""Jobs that advise users from where stations stand and how they fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators.nearby import pairs_within_reach
from dockcast.plans.run import ForecastRun
from dockcast.plans.sql_common import CLASSIFIED_CTE, with_ctes


def station_places(info: DataFrame) -> DataFrame:
    """(station_id, lat, lon, reach) from each station's newest metadata that has all three."""
    place = F.struct((-F.col("info_year")).alias("age"), "lat", "lon", F.col("nearby_distance").alias("reach"))
    whole = info.dropna(subset=["lat", "lon", "nearby_distance"])
    return whole.groupBy("station_id").agg(F.min(place).alias("p")).select("station_id", "p.lat", "p.lon", "p.reach")


def hourly_availability(snapshots: DataFrame) -> DataFrame:
    """(station_id, hour, share): the part of snapshots with a bike count that hold at least one bike."""
    known = snapshots.where(F.col("num_bikes_available").isNotNull())
    share = F.avg((F.col("num_bikes_available") > 0).cast("double"))
    return known.groupBy("station_id", F.hour("last_updated").alias("hour")).agg(share.alias("share"))


def nearby_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """For each station and hour of day, the station in reach that most often has bikes.

    A station's own metadata says how far its users go. Ties go to the nearer station,
    then to the smaller id. Stations without a place are left out.
    """
    run = ForecastRun(spark, root)
    places = station_places(run.info)
    hours = hourly_availability(run.clean).join(places.select("station_id"), "station_id", "left_semi")
    other = hours.select(F.col("station_id").alias("other"), "hour", F.col("share").alias("other_share"))
    choice = F.struct((-F.col("other_share")).alias("rank"), "distance_m", F.col("other").alias("alternative_id"), "other_share")
    best = pairs_within_reach(places, "station_id").join(other, "other").groupBy("station_id", "hour").agg(F.min(choice).alias("best"))
    return hours.join(best, ["station_id", "hour"], "left").select(
        "station_id", "hour", "share", "best.alternative_id", "best.distance_m", F.col("best.other_share").alias("alternative_share")
    )


NEARBY_ALTERNATIVES_SQL = with_ctes(
    CLASSIFIED_CTE
    + """,
places AS (
  SELECT station_id, lat, lon, nearby_distance FROM station_info
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND nearby_distance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY info_year DESC, lat, lon, nearby_distance) = 1
),
shares AS (
  SELECT station_id, CAST(hour(last_updated) AS INTEGER) AS hour,
         avg(CASE WHEN num_bikes_available > 0 THEN 1.0 ELSE 0.0 END) AS share
  FROM clean JOIN places USING (station_id) WHERE num_bikes_available IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT a.station_id, b.station_id AS other, a.nearby_distance,
         2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
  FROM places a JOIN places b ON a.station_id <> b.station_id
)""",
    """
SELECT s.station_id, s.hour, s.share, o.station_id AS alternative_id, p.distance_m, o.share AS alternative_share
FROM shares s
LEFT JOIN (pairs p JOIN shares o ON o.station_id = p.other)
  ON p.station_id = s.station_id AND o.hour = s.hour AND p.distance_m <= p.nearby_distance
QUALIFY row_number() OVER (PARTITION BY s.station_id, s.hour
                           ORDER BY o.share DESC NULLS LAST, p.distance_m, o.station_id) = 1""",
)
