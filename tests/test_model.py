"""The forecaster learns a periodic panel, survives a save/load round trip, and scores requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockcast.functions.parsing import epoch_to_wall_time
from dockcast.model import forecaster as fc
from dockcast.operators import features as feat
from dockcast.operators import metrics
from dockcast.plans.forecasting import score_requests


def periodic(spark):
    rows = []
    for s in range(5):
        for i in range(600):
            b = abs((i + 3 * s) % 24 - 12)
            rows.append((str(s), b, 20 - b, 1672531200 + 240 * i, i))
    df = spark.createDataFrame(rows, "station_id string, num_bikes_available int, num_docks_available int, e long, i int")
    return df.select("station_id", "num_bikes_available", "num_docks_available",
                     epoch_to_wall_time(F.col("e")).alias("last_updated"), "i")


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    rows = periodic(spark)
    train_rows, test_rows = rows.where("i < 480"), rows.where("i >= 480")
    dictionary = feat.fit_station_dictionary(train_rows)
    train = feat.build_features(train_rows, dictionary)
    test = feat.build_features(test_rows, dictionary)
    labels = [r[0] for r in dictionary.orderBy("station_encoded").collect()]
    model = fc.fit_forecaster(train, labels, fc.TreeParams(10, 0.1, 5, 42))
    return model, train, test


def test_beats_persistence_and_mean(spark, trained):
    model, train, test = trained
    mae = metrics.error_summary(fc.predict(model, test), "prediction").first().mae
    persistence = metrics.error_summary(test, "lag_1").first().mae
    mean = train.agg(F.avg("target")).first()[0]
    mean_mae = test.agg(F.avg(F.abs(F.col("target") - F.lit(mean)))).first()[0]
    assert mae < 0.5 * persistence and mae < 0.5 * mean_mae


def test_reload_predicts_identically(spark, trained, tmp_path):
    model, _, test = trained
    path = fc.save_model(model, str(tmp_path / "m"))
    again = fc.load_model(path)
    both = fc.predict(again, fc.predict(model, test), "reloaded")
    assert both.where(F.col("prediction") != F.col("reloaded")).count() == 0
    assert fc.model_labels(again) == ["0", "1", "2", "3", "4"]


def test_requests_match_feature_scoring(spark, trained):
    model, _, test = trained
    feats = test.limit(20).withColumn("request_id", F.monotonically_increasing_id())
    reqs = feats.select(
        "request_id", "station_id", "hour", "dayofweek", "month",
        F.col("weekend").cast("int").alias("weekend"), "num_docks_available", "lag_1", "lag_2", "lag_3",
    )
    scored = score_requests(model, reqs).select("request_id", F.col("prediction").alias("p_req"))
    direct = fc.predict(model, feats).select("request_id", "prediction")
    joined = scored.join(direct, "request_id")
    assert joined.count() == 20
    assert joined.where(F.col("p_req") != F.col("prediction")).count() == 0


def test_request_statuses(spark, trained):
    model, _, _ = trained
    # Made-up requests covering each validation outcome.
    rows = [
        (1, "99", 8, 1, 1, 0, 5, 1.0, 2.0, 3.0),     # unknown station
        (2, "1", 8, 1, 1, 2, 5, 1.0, 2.0, 3.0),      # weekend out of 0/1
        (3, "1", 8, 1, 1, 0, 5, None, 2.0, 3.0),     # null lag
        (4, "01", 99, 1, 1, 0, 5, 1.0, 2.0, 3.0),    # hour not checked
    ]
    reqs = spark.createDataFrame(
        rows,
        "request_id long, station_id string, hour int, dayofweek int, month int, weekend int, "
        "num_docks_available int, lag_1 double, lag_2 double, lag_3 double",
    )
    got = {r.request_id: (r.status, r.prediction is None) for r in score_requests(model, reqs).collect()}
    assert got == {
        1: ("unknown_station", True),
        2: ("invalid_request", True),
        3: ("invalid_request", True),
        4: ("ok", False),
    }
