"""Jobs around the trained model, on a small made-up feed with few shallow trees, against plain arithmetic."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from statistics import fmean

import pytest

from dockcast.config import DEFAULT, FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS
from dockcast.plans import forecasting
from dockcast.plans.run import ForecastRun
from tests.feed import folder

SMALL = replace(DEFAULT, n_estimators=2, max_depth=2, trace_start=datetime(2023, 1, 1, 0, 30), trace_end=datetime(2023, 1, 2))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return folder(spark, tmp_path_factory.mktemp("feed") / "a", ["1", "2", "3"])


@pytest.fixture(scope="module")
def scored(spark, root):
    """Every test feature row with its prediction."""
    run = ForecastRun(spark, root, SMALL)
    model, _ = forecasting.main_forecaster(run)
    return forecasting.test_predictions(run, model).select(*FEATURE_TABLE_COLUMNS, "prediction").collect()


def test_model_stations_and_inputs(spark, root):
    assert [tuple(r) for r in forecasting.list_model_stations(spark, root, SMALL).orderBy("station_encoded").collect()] == [("1", 0), ("2", 1), ("3", 2)]
    inputs = forecasting.feature_importance(spark, root, SMALL).orderBy("input_index").collect()
    assert [r["input_name"] for r in inputs] == list(FEATURE_COLUMNS) and sum(r["importance"] for r in inputs) == pytest.approx(1)


def test_written_predictions(spark, root, scored):
    got = forecasting.export_test_predictions(spark, root, SMALL).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, scored), key=repr) and len(got) == 3 * 31


def test_trace_of_the_second_station(spark, root, scored):
    station = ForecastRun(spark, root, SMALL).stations.where("rank = 2").first()["station_id"]
    want = [
        (r["last_updated"], r["num_bikes_available"], r["target"], r["prediction"])
        for r in scored
        if r["station_id"] == station and SMALL.trace_start <= r["last_updated"] < SMALL.trace_end
    ]
    assert sorted(map(tuple, forecasting.station_trace(spark, root, SMALL).collect())) == sorted(want) and want


@pytest.mark.parametrize(
    "job,key",
    [
        (forecasting.model_error_by_station, lambda r: r["station_id"]),
        (forecasting.model_error_by_hour, lambda r: r["hour"]),
        (forecasting.model_error_by_month, lambda r: f"{r['last_updated']:%Y-%m}"),
    ],
)
def test_errors_by_group(spark, root, scored, job, key):
    groups = defaultdict(list)
    for r in scored:
        groups[key(r)].append((abs(r["target"] - r["prediction"]), abs(r["target"] - r["lag_1"])))
    got = {r[0]: tuple(r[1:]) for r in job(spark, root, SMALL).collect()}
    assert got == {k: (len(x), *(pytest.approx(fmean(side)) for side in zip(*x))) for k, x in groups.items()}


def test_whole_job(spark, root, scored):
    rows = forecasting.train_evaluate_forecaster(spark, root, SMALL).collect()
    got = {(r["step"], r["metric"]): r["value"] for r in rows}
    errors = [r["target"] - r["prediction"] for r in scored]
    old = [r["target"] - r["lag_1"] for r in scored]
    want = {
        ("select", "n_stations"): 3, ("features", "n_train"): 3 * 71, ("features", "n_test"): len(scored),
        ("evaluate", "model_mae"): fmean(map(abs, errors)), ("evaluate", "model_rmse"): fmean(x * x for x in errors) ** 0.5,
        ("baseline", "persistence_mae"): fmean(map(abs, old)), ("baseline", "persistence_rmse"): fmean(x * x for x in old) ** 0.5,
        ("tune", "best_candidate"): 0,
    }
    assert {k: got[k] for k in want} == pytest.approx(want)
    fold = forecasting.validate_by_year(spark, root, SMALL).first()
    gap = forecasting.generalization_gap(spark, root, SMALL).first()
    assert (got["validate", "year_fold_mae"], got["validate", "generalization_gap"]) == pytest.approx((fold["mae"], gap["gap"]))
    written = forecasting.read_predictions(spark, rows[0]["predictions_path"])
    assert written.count() == len(scored)


def test_whole_job_tunes_once(spark, root, monkeypatch):
    runs, tune = [], forecasting.grid_results
    monkeypatch.setattr(forecasting, "grid_results", lambda run: runs.append(run) or tune(run))
    forecasting.train_evaluate_forecaster(spark, root, SMALL)
    assert len(runs) == 1
