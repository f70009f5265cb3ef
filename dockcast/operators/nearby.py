"""Pairs of places within a distance that each place sets for itself, by a join on grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0  # metres
MARGIN = 0.01  # metres that a cell is larger than needed, against rounding


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two points in degrees, on a sphere (haversine formula)."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b))]
    chord = half[0] * half[0] + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half[1] * half[1]
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def _cell(level: Column, steps: tuple[int, int, int] | None = None) -> Column:
    """The cell of a point at a level, or the one so many steps from it."""
    lat, lon = F.radians("lat"), F.radians("lon")
    space = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    axes = [F.floor(x * EARTH_RADIUS / F.pow(F.lit(2.0), level)) + F.lit(s) for x, s in zip(space, steps or (0, 0, 0))]
    return F.struct(level.alias("level"), *[a.alias(n) for a, n in zip(axes, "xyz")])


def pairs_within_reach(places: DataFrame, key: str) -> DataFrame:
    """(``key``, other, distance_m): for each place, all others at most its ``reach`` metres away.

    ``places`` has one row per ``key`` with ``lat``, ``lon`` (degrees) and ``reach``.
    Space is cut into cubes, so neither poles nor the date line are special. A place
    looks for others in cubes at least as long as its reach: its own and those around
    it. Reaches are rounded up to powers of two, and places are laid out once for each
    power in use, of which there are at most 25.
    """
    level = F.ceil(F.log2(F.greatest(F.col("reach") + MARGIN, F.lit(1.0))))
    level = F.least(level, F.lit(24)).cast("int")  # a cube of 2**24 metres is longer than the radius
    asking = places.where(F.col("reach") >= 0).withColumn("level", level)
    around = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]
    left = asking.withColumn("cell", F.explode(F.array(*[_cell(F.col("level"), s) for s in around])))
    levels = asking.agg(F.collect_set("level").alias("levels"))  # one row
    right = places.crossJoin(levels).withColumn("level", F.explode("levels")).select(
        F.col(key).alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), _cell(F.col("level")).alias("cell")
    )
    distance = great_circle(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    near = left.join(right, "cell").where(F.col(key) != F.col("other")).withColumn("distance_m", distance)
    return near.where(F.col("distance_m") <= F.col("reach")).select(key, "other", "distance_m")
