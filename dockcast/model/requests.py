"""Validation of caller-supplied forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.config import FEATURE_COLUMNS
from dockcast.functions.parsing import normalize_station_id

REQUEST_FIELDS = ("station_id",) + tuple(c for c in FEATURE_COLUMNS if c != "station_encoded")

INVALID = "invalid_request"
UNKNOWN = "unknown_station"
NO_HISTORY = "no_history"
OK = "ok"


def request_status(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Adds ``status`` and ``station_encoded`` to each request.

    status is 'invalid_request' when a field is null or weekend is not 0/1,
    else 'unknown_station' when the normalized id is not in the dictionary,
    else 'ok'. Other range errors (hour 99, dayofweek 7) are not rejected.
    """
    missing = F.lit(False)
    for c in REQUEST_FIELDS:
        missing = missing | F.col(c).isNull()
    invalid = missing | ~F.col("weekend").isin(0, 1)
    keyed = requests.withColumn("_sid", normalize_station_id("station_id"))
    codes = dictionary.select(F.col("station_id").alias("_sid"), "station_encoded")
    joined = keyed.join(codes, "_sid", "left")
    status = (
        F.when(F.coalesce(invalid, F.lit(True)), F.lit(INVALID))
        .when(F.col("station_encoded").isNull(), F.lit(UNKNOWN))
        .otherwise(F.lit(OK))
    )
    return joined.withColumn("status", status).drop("_sid")
