"""Stored results belong to their inputs and settings; jobs keep their rules on empty and tied input."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from dockcast.config import DEFAULT
from dockcast.model import forecaster as fc
from dockcast.plans import features, forecasting, quality
from dockcast.plans.run import ForecastRun
from tests.feed import HEADER, RAW, folder, lines, manifest

SMALL = replace(DEFAULT, n_estimators=2, max_depth=2)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return folder(spark, tmp_path_factory.mktemp("feed") / "a", ["1", "2", "3"])


@pytest.fixture(scope="module")
def without_test_features(spark, tmp_path_factory):
    """Tables whose test period has five snapshots, too few for a feature row."""
    path = str(tmp_path_factory.mktemp("feed") / "b")
    spark.createDataFrame(lines(0, 2021, ["1"]) + lines(1, 2023, ["1"], 5), RAW).write.parquet(f"{path}/bike_status.parquet")
    manifest(spark, [(0, 2021, HEADER, 0), (1, 2023, HEADER, 0)]).write.parquet(f"{path}/status_files.parquet")
    return path


def test_models_belong_to_folder_and_settings(spark, root, tmp_path):
    other = folder(spark, tmp_path / "other", ["1", "4"])
    runs = [(root, SMALL), (root, replace(SMALL, n_stations=1)), (root, replace(SMALL, postal_code="08005")), (other, SMALL)]
    known = [fc.model_labels(forecasting.main_forecaster(ForecastRun(spark, r, cfg))[0]) for r, cfg in runs]
    assert known[0] == ["1", "2", "3"] and len(known[1]) == 1 and known[2] == ["1"] and known[3] == ["1", "4"]


def test_latest_metadata_belongs_to_folder(spark, root, tmp_path):
    other = folder(spark, tmp_path / "other", ["9"])
    for path, stations in ((root, {"1", "2", "3"}), (other, {"9"}), (root, {"1", "2", "3"})):
        rows = quality.station_info_latest(spark, path).collect()
        assert {r.station_id for r in rows} == stations and {r.info_year for r in rows} == {2022}


def test_tuning_and_year_fold(spark, root):
    run = ForecastRun(spark, root, SMALL)
    grid = forecasting.grid_results(run)
    assert grid.select("mae").distinct().count() == 1
    assert forecasting.pick_best(grid).first().candidate == 0
    fold = forecasting._validate_by_year(run).first()
    # Each station's series runs on over the year's end: it loses 3 rows at its start and 6 at its end.
    assert (fold.n_fit, fold.n_validate) == (3 * 37, 3 * 34)
    gap = forecasting._generalization_gap(run).first()
    assert gap.val_mae == pytest.approx(fold.mae) and gap.gap == pytest.approx(gap.val_mae - gap.train_mae)


def test_postal_code_forecaster(spark, root):
    row = forecasting.train_postal_code_forecaster(spark, root, replace(SMALL, postal_code="08005")).first()
    assert (row.n_stations, row.n_train, row.n_test) == (1, 71, 31)
    assert row.rmse >= row.mae and row.persistence_rmse >= row.persistence_mae
    with pytest.raises(ValueError, match="station selection"):
        forecasting.train_postal_code_forecaster(spark, root, replace(SMALL, postal_code="1"))


def test_no_test_features(spark, without_test_features):
    path = without_test_features
    with pytest.raises(Exception, match="no rows: test features"):
        features.persistence_baseline_metrics(spark, path).collect()
    got = {r.split: (r.n_rows, r.mae) for r in features.persistence_error_by_split(spark, path).collect()}
    assert got["test"] == (0, None) and got["train"][0] == 31


def test_inputs_without_pairs_keep_their_row(spark, tmp_path):
    path = str(tmp_path)
    raw = spark.createDataFrame(lines(0, 2021, ["1"]), RAW).withColumn("num_docks_available", F.lit("NA"))
    raw.write.parquet(f"{path}/bike_status.parquet")
    manifest(spark, [(0, 2021, HEADER, 0)]).write.parquet(f"{path}/status_files.parquet")
    got = {r.input_name: (r.n_pairs, r.pearson) for r in features.lag_correlation(spark, path).collect()}
    assert len(got) == 8 and got["num_docks_available"] == (0, None) and got["lag_1"][0] == 31


def test_distinct_counts(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rows = ForecastRun(spark, path).clean.withColumn("month", F.date_format("last_updated", "yyyy-MM"))
    exact = rows.groupBy("month").agg(F.count_distinct("station_id").alias("s"), F.count_distinct("station_id", "last_updated").alias("p"))
    both = quality.distinct_stations_per_month_approx(spark, path).join(exact, "month", "full").collect()
    for r in both:
        assert r.stations_est == r.s and abs(r.snapshots_est - r.p) <= (0.05 * r.p if r.p >= 1000 else 0)
