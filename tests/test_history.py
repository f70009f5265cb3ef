"""Inputs looked up in the snapshot history equal those of a plain search, request by request."""

from __future__ import annotations

import bisect
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from dockcast.config import DEFAULT
from dockcast.functions.parsing import normalize_station_id
from dockcast.model import forecaster as fc
from dockcast.operators.history import latest_rows
from dockcast.plans import forecasting
from dockcast.plans.run import ForecastRun

SMALL = replace(DEFAULT, n_estimators=2, max_depth=2)


def key(row):
    """Series order: time, bikes, docks, nulls first."""
    return [row[0], *((x is not None, x or 0) for x in row[1:])]


def test_latest_rows(spark):
    """A busy key over days with one to many rows, ties in time, and moments in days without any."""
    start = datetime(2022, 3, 1)
    rows = [("a", start + timedelta(minutes=7 * i * i), i % 5 or None, i % 3) for i in range(60)] * 2
    rows += [("b", start, 1, None), ("b", start, None, 1), ("b", start + timedelta(days=9), 3, 3)]
    stored = spark.createDataFrame(rows, "station string, t timestamp_ntz, x int, y int")
    asked = [(k, start + timedelta(hours=h)) for k in ("a", "b", "c") for h in (-1, 0, 1, 23, 24, 25, 100, 215, 216, 217, 3000)]
    moments = spark.createDataFrame([*asked, asked[3], (None, start), ("a", None)], "station string, moment timestamp_ntz")
    got = {(r["station"], r["moment"]): [tuple(x) for x in r["latest"]] for r in latest_rows(moments, stored, "station", "t", ["x", "y"], 4).collect()}
    want = {(k, m): sorted((r[1:] for r in rows if r[0] == k and r[1] <= m), key=key)[::-1][:4] for k, m in asked}
    assert got == want


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_requests_equal_plain_search(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    got = {r["request_id"]: r for r in forecasting.forecast_requests_from_history(spark, root, SMALL).collect()}
    run = ForecastRun(spark, root, SMALL)
    model, _ = forecasting.main_forecaster(run)
    known, series = set(fc.model_labels(model)), {}
    for r in run.clean.select("station_id", "last_updated", "num_bikes_available", "num_docks_available").collect():
        series.setdefault(r[0], []).append(tuple(r[1:]))
    for rows in series.values():
        rows.sort(key=key)
    requests = run.requests.select("request_id", normalize_station_id("station_id").alias("s"), "requested_at").collect()
    assert len(got) == len(requests)
    statuses = set()
    for request_id, station, at in requests:
        rows = series.get(station, [])
        last = rows[: bisect.bisect_right(rows, at, key=lambda r: r[0])][:-5:-1]
        lags = [r[1] for r in last[1:]]
        status = "invalid_request" if station is None else "unknown_station" if station not in known else "ok"
        if status == "ok" and (len(lags) < 3 or None in lags):
            status = "no_history"
        r = got[request_id]
        want = (status, last[0][0], last[0][2], *lags) if status == "ok" else (status, *[None] * 5)
        assert tuple(r)[1:-1] == want and (r["prediction"] is None) == (status != "ok")
        statuses.add(status)
    assert {"ok", "unknown_station"} <= statuses


def test_prediction_equals_that_of_the_latest_state(spark, data_dir):
    """Asked after the end of the history, a station gets the forecast of its latest state."""
    run = ForecastRun(spark, f"{data_dir}/sf0.001", SMALL)
    model, _ = forecasting.main_forecaster(run)
    latest = fc.predict(model, forecasting.latest_features(run.clean.join(fc.model_dictionary(spark, model), "station_id", "left_semi")))
    want = {r["station_id"]: r["prediction"] for r in latest.collect()}
    asked = spark.createDataFrame([(i, s, datetime(2030, 1, 1)) for i, s in enumerate(want)], "request_id long, station_id string, requested_at timestamp_ntz")
    got = {r["request_id"]: r["prediction"] for r in forecasting.score_from_history(model, asked, run.clean).collect()}
    assert want and got == dict(enumerate(want.values()))


def test_warning_quality(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    run = ForecastRun(spark, root, SMALL)
    model, _ = forecasting.main_forecaster(run)
    want = {}
    for r in forecasting.test_predictions(run, model).collect():
        n = want.setdefault(r["station_id"], [0] * 6)
        empty, old, new = r["target"] == 0, r["lag_1"] < 0.5, r["prediction"] < 0.5
        for i, x in enumerate((True, empty, old, old and empty, new, new and empty)):
            n[i] += x
    got = {r[0]: list(r[1:]) for r in forecasting.empty_station_warning_quality(spark, root, SMALL).collect()}
    assert got == want and any(n[1] for n in got.values())
