"""Cell parsing and normalization rules on hand-picked edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockcast.functions import parsing as p
from dockcast.operators.selection import in_time_range
from dockcast.config import DEFAULT
from dockcast.sources.snapshots import classify_rows


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_station_ids_normalize(spark):
    got = _one(spark, ["1", "01", "1.0", " 1 ", "0", "000", "abc", "", None, "12.50"], p.normalize_station_id)
    assert got == ["1", "1", "1", "1", "0", "0", "abc", None, None, "12.50"]


def classified(spark, cells):
    """Lines of one made-up file: station 1 with the given bike count and time texts."""
    rows = [(7, "1", bikes, "3", time) for bikes, time in cells]
    raw = spark.createDataFrame(rows, "file_id long, station_id string, num_bikes_available string, num_docks_available string, last_updated string")
    header = "station_id,num_bikes_available,num_docks_available,last_updated"
    files = spark.createDataFrame([(7, "x/2022_03_STATIONS.csv", header)], "file_id long, path string, header string")
    return classify_rows(raw, files.withColumn("modified_at", F.current_timestamp()))


def test_counts(spark):
    texts = ["12", "12.0", " 7 ", "", "NA", "nan", "NULL", "N/A", "n/a", None, "?", "#ERR", "12.5", "3000000000"]
    got = {r.raw_num_bikes_available: (r.num_bikes_available, r.reason) for r in classified(spark, [(x, "0") for x in texts]).collect()}
    missing = dict.fromkeys(["", "NA", "nan", "NULL", "N/A", "n/a", None], (None, None))
    malformed = dict.fromkeys(["?", "#ERR", "12.5", "3000000000"], (None, "bad_count"))
    assert got == {"12": (12, None), "12.0": (12, None), " 7 ": (7, None)} | missing | malformed


def test_times(spark):
    good = ["1672531200", "1672531200.0"]
    bad = ["nan", "", "1970-01-01T00:00:00", None, "99999999999999", "-99999999999999"]
    got = {r.raw_last_updated: r.reason for r in classified(spark, [("1", x) for x in good + bad]).collect()}
    assert got == dict.fromkeys(good) | dict.fromkeys(bad, "bad_last_updated")


def test_wall_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        r = spark.range(1).select(p.epoch_to_wall_time(F.lit(1672531200)).alias("t")).select(
            F.hour("t"), F.weekday("t")
        ).first()
        assert tuple(r) == (0, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_half_open_test_period(spark):
    epochs = [1672531199, 1672531200, 1711929599, 1711929600]
    df = spark.createDataFrame([(e,) for e in epochs], "e long").select(
        "e", p.epoch_to_wall_time(F.col("e")).alias("last_updated")
    )
    kept = [r[0] for r in in_time_range(df, DEFAULT.test_start, DEFAULT.test_end).orderBy("e").collect()]
    assert kept == [1672531200, 1711929599]


def test_postal_codes_compare_as_numbers(spark):
    from dockcast.operators.selection import stations_by_postal_code

    rows = [("a", 2022, "08005"), ("b", 2022, "8005"), ("c", 2022, "8005.0"), ("d", 2022, "abc"),
            ("e", 2022, ""), ("f", 2022, None), ("g", 2021, "08005")]
    info = spark.createDataFrame(rows, "station_id string, info_year int, post_code string")
    got = [tuple(r) for r in stations_by_postal_code(info, "08005", 2022).orderBy("rank").collect()]
    assert got == [("a", 1), ("b", 2), ("c", 3)]
