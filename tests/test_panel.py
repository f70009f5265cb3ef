"""A small panel whose features, activity and errors were computed by hand."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from dockcast.functions.parsing import epoch_to_wall_time
from dockcast.operators import features as feat
from dockcast.operators import metrics
from dockcast.operators import selection as sel

PANEL = {
    "1": [5, 7, 6, 6, 9, 4, 4, 8, 10, 3, 2, 5],
    "10": [0, 1, 2, 3, 4, 5, 6, 7, 8, 9],
    "2": [9, 0, 0, 0, 0, 0, 0, 0, 0],
    "3": [4],
}


def panel(spark):
    rows = []
    for sid, bikes in PANEL.items():
        for i, b in enumerate(bikes):
            rows.append((sid, b, 20 - b, 1672616640 + 240 * i))
    df = spark.createDataFrame(rows, "station_id string, num_bikes_available int, num_docks_available int, e long")
    return df.select(
        "station_id", "num_bikes_available", "num_docks_available",
        epoch_to_wall_time(F.col("e")).alias("last_updated"),
    )


def test_activity_and_ranks(spark):
    act = sel.station_activity(panel(spark))
    top = sel.top_active_stations(act, 100)
    got = [(r.station_id, r.activity, r.rank) for r in top.orderBy("rank").collect()]
    assert got == [("1", 28, 1), ("10", 9, 2), ("2", 9, 3), ("3", 0, 4)]


def test_dictionary_and_features(spark):
    rows = panel(spark)
    dictionary = feat.fit_station_dictionary(rows)
    codes = {r.station_id: r.station_encoded for r in dictionary.collect()}
    assert codes == {"1": 0, "10": 1, "2": 2, "3": 3}
    f = feat.build_features(rows, dictionary)
    got = sorted(
        (r.station_id, r.num_bikes_available, r.hour, r.dayofweek, r.weekend, r.lag_1, r.lag_2, r.lag_3, r.target)
        for r in f.collect()
    )
    assert got == sorted([
        ("1", 6, 23, 6, True, 6.0, 7.0, 5.0, 3.0),
        ("1", 9, 0, 0, False, 6.0, 6.0, 7.0, 2.0),
        ("1", 4, 0, 0, False, 9.0, 6.0, 6.0, 5.0),
        ("10", 3, 23, 6, True, 2.0, 1.0, 0.0, 9.0),
    ])
    err = metrics.error_summary(f, "lag_1").first()
    assert err.n_rows == 4 and abs(err.mae - 4.5) < 1e-9 and abs(err.rmse - 4.7434) < 1e-4
    prof = {r.hour: r.avg for r in f.groupBy("hour").agg(F.avg("num_bikes_available").alias("avg")).collect()}
    assert prof == {0: 6.5, 23: 4.5}
    held = feat.ordered_holdout(feat.numbered_rows(f), 0.2).where(F.col("split") == "validate").collect()
    assert [r.station_id for r in held] == ["10"]


def test_blank_count_drops_its_neighbours(spark):
    bikes = [i % 7 for i in range(20)]
    rows = [("9", None if i == 10 else b, 5, 1672616640 + 240 * i) for i, b in enumerate(bikes)]
    df = spark.createDataFrame(rows, "station_id string, num_bikes_available int, num_docks_available int, e long")
    df = df.select("station_id", "num_bikes_available", "num_docks_available",
                   epoch_to_wall_time(F.col("e")).alias("last_updated"))
    f = feat.build_features(df, feat.fit_station_dictionary(df))
    assert f.count() == 7
    assert f.where(F.col("num_bikes_available").isNull()).count() == 1


def test_rmse_not_below_mae(spark):
    f = feat.build_features(panel(spark), feat.fit_station_dictionary(panel(spark)))
    e = metrics.error_summary(f, "lag_1").first()
    assert e.rmse >= e.mae - 1e-12 and not math.isnan(e.mae)
