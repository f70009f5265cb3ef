"""Jobs that train, tune, validate, save and apply the forecaster."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.config import DEFAULT, FEATURE_TABLE_COLUMNS, ForecastConfig
from dockcast.functions.parsing import month_text, normalize_station_id, with_calendar
from dockcast.model import forecaster as fc
from dockcast.model.requests import INVALID, NO_HISTORY, OK, REQUEST_FIELDS, UNKNOWN, request_status
from dockcast.operators import features as feat
from dockcast.operators import metrics
from dockcast.operators.history import latest_rows
from dockcast.operators.selection import in_time_range, nth_station, require_rows, restrict_to_stations, series_order
from dockcast.operators.series import add_offsets, day_bucket
from dockcast.plans.run import ForecastRun, count_row
from dockcast.session import each_at_once, fresh_dir, written

PREDICTION_COLUMNS = ("station_id", "last_updated", "target", "prediction")


def _labels(dictionary: DataFrame) -> list[str]:
    # The dictionary holds one row per station; a model needs it whole.
    return [r[0] for r in dictionary.orderBy("station_encoded").select("station_id").collect()]


def default_params(run: ForecastRun) -> fc.TreeParams:
    c = run.cfg
    return fc.TreeParams(c.n_estimators, c.learning_rate, c.max_depth, c.seed)


def main_forecaster(run: ForecastRun, params: fc.TreeParams | None = None) -> tuple[fc.Forecaster, str]:
    """The forecaster trained on all training features (default or given parameters)."""
    params = params or default_params(run)
    return fc.stored_forecaster(
        run.spark,
        run.root,
        "selected",
        params,
        run.cfg,
        lambda: (run.train_table, _labels(run.dictionary)),
    )


def test_predictions(run: ForecastRun, model: fc.Forecaster) -> DataFrame:
    return fc.predict(model, run.test_table)


def train_forecaster(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Trains (or reloads) the forecaster and scores every test feature row."""
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    return test_predictions(run, model).select(*PREDICTION_COLUMNS)


def evaluate_forecaster(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """MAE and RMSE of the forecaster over the test feature rows."""
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    return metrics.error_summary(test_predictions(run, model), "prediction")


def train_postal_code_forecaster(
    spark: SparkSession, root: str, cfg: ForecastConfig = replace(DEFAULT, postal_code="08005")
) -> DataFrame:
    """Size and errors of a forecaster for the stations of one postal code, in one row.

    Test rows of stations that the training files lack are left out.
    """
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    rows = restrict_to_stations(run.selected_test_rows, run.dictionary)
    test = require_rows(written(feat.build_features(rows, run.dictionary, cfg), "test_features"), "test features")
    errors = metrics.error_summary(fc.predict(model, test), "prediction").withColumnRenamed("n_rows", "n_test")
    persistence = metrics.error_summary(test, "lag_1").select(F.col("mae").alias("persistence_mae"), F.col("rmse").alias("persistence_rmse"))
    return count_row(n_stations=run.stations, n_train=run.train_table).crossJoin(errors).crossJoin(persistence)


def model_error_by_station(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per-station forecaster and persistence MAE on the test period."""
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    return metrics.model_vs_persistence(test_predictions(run, model), ["station_id"])


def model_error_by_hour(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Forecaster and persistence MAE per UTC hour on the test period."""
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    return metrics.model_vs_persistence(test_predictions(run, model), ["hour"])


def model_error_by_month(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Forecaster and persistence MAE per month of the test period."""
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    rows = test_predictions(run, model).withColumn("month", month_text("last_updated"))
    return metrics.model_vs_persistence(rows, ["month"])


def station_trace(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Actual counts, targets and predictions of the second selected station over a week."""
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    station = nth_station(run.stations, run.cfg.trace_index).select("station_id")
    rows = in_time_range(run.test_table, run.cfg.trace_start, run.cfg.trace_end)
    rows = rows.join(F.broadcast(station), "station_id", "left_semi")
    return fc.predict(model, rows).select(
        "last_updated", F.col("num_bikes_available").alias("actual"), "target", "prediction"
    )


def feature_importance(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Importance of each of the nine inputs in the trained forecaster."""
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    return fc.feature_importances(spark, model)


def list_model_stations(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The station ids the saved forecaster can score, with their codes, read from storage."""
    run = ForecastRun(spark, root, cfg)
    _, path = main_forecaster(run)
    return fc.model_dictionary(spark, fc.load_model(path))


def score_requests(model: fc.Forecaster, requests: DataFrame) -> DataFrame:
    """Validates requests and scores the valid ones of known stations, in one pass.

    Columns: request_id, station_id, status, prediction (null unless 'ok').
    Rows that are not 'ok' are fed placeholder inputs and their prediction is
    masked, so no row is ever joined back or scored apart.
    """
    spark = requests.sparkSession
    labels = fc.model_labels(model)
    checked = request_status(requests, fc.model_dictionary(spark, model))
    ok = F.col("status") == OK
    inputs = [F.when(ok, normalize_station_id("station_id")).otherwise(F.lit(labels[0])).alias("station_id")]
    for c in REQUEST_FIELDS[1:]:
        inputs.append(F.when(ok, F.col(c)).otherwise(F.lit(0)).alias(c))
    staged = checked.select(
        "request_id", F.col("station_id").alias("_request_station"), "status", *inputs
    )
    return fc.predict(model, staged).select(
        "request_id",
        F.col("_request_station").alias("station_id"),
        "status",
        F.when(ok, F.col("prediction")).alias("prediction"),
    )


def score_forecast_requests(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Scores the table of forecast requests with the saved forecaster."""
    run = ForecastRun(spark, root, cfg)
    _, path = main_forecaster(run)
    return score_requests(fc.load_model(path), run.requests)


def export_predictions(scored: DataFrame, path: str) -> str:
    """Writes feature rows with their prediction as CSV with a header."""
    (
        scored.select(*FEATURE_TABLE_COLUMNS, "prediction")
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return path


PREDICTION_CSV_SCHEMA = (
    "station_id STRING, num_bikes_available INT, num_docks_available INT, last_updated TIMESTAMP_NTZ, "
    "station_encoded INT, hour INT, dayofweek INT, month INT, weekend BOOLEAN, lag_1 DOUBLE, "
    "lag_2 DOUBLE, lag_3 DOUBLE, target DOUBLE, prediction DOUBLE"
)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .schema(PREDICTION_CSV_SCHEMA)
        .csv(path)
    )


def export_test_predictions(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Writes the test feature rows with predictions to a CSV folder and reads it back."""
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    path = export_predictions(test_predictions(run, model), fresh_dir(spark, "predictions"))
    return read_predictions(spark, path)


def save_and_reload_forecaster(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Saves the forecaster with its dictionary, reloads it, and scores with both."""
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    path = fc.save_model(model, fresh_dir(spark, "saved_model"))
    reloaded = fc.load_model(path)
    both = fc.predict(reloaded, fc.predict(model, run.test_table), "reloaded_prediction")
    return both.select("station_id", "last_updated", "prediction", "reloaded_prediction")


def latest_features(clean: DataFrame) -> DataFrame:
    """Per station, the latest clean snapshot with the bike counts of the three before it."""
    spec = {f"lag_{k}": ("num_bikes_available", -k) for k in (1, 2, 3)}
    spec["_next"] = ("_one", 1)
    d = add_offsets(
        clean.withColumn("_one", F.lit(1)), "station_id", series_order(), day_bucket("last_updated"), spec
    )
    last = d.where(F.col("_next").isNull()).dropna(subset=["lag_1", "lag_2", "lag_3"])
    last = with_calendar(last, "last_updated")
    return last.select(
        "station_id",
        "last_updated",
        "num_docks_available",
        "hour",
        "dayofweek",
        "month",
        "weekend",
        *[F.col(f"lag_{k}").cast("double").alias(f"lag_{k}") for k in (1, 2, 3)],
    )


def forecast_latest_station_state(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Forecast for every known station from its latest clean snapshot and the three before it."""
    run = ForecastRun(spark, root, cfg)
    _, path = main_forecaster(run)
    model = fc.load_model(path)
    known = fc.model_dictionary(spark, model).select("station_id")
    rows = restrict_to_stations(run.clean, known)
    return fc.predict(model, latest_features(rows)).select(
        "station_id", "last_updated", "lag_1", "lag_2", "lag_3", "prediction"
    )


def score_from_history(model: fc.Forecaster, requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Forecasts for stations at moments, with all inputs looked up in the snapshot history.

    Only station_id and requested_at (UTC wall time) of a request count. Its inputs are
    the station's latest snapshot up to that moment, however old, and the three before it.
    status is 'invalid_request' without a station id, else 'unknown_station' if the model
    lacks the station, else 'no_history' without four snapshots or with a lag missing, else 'ok'.
    """
    spark = requests.sparkSession
    asked = requests.select("request_id", normalize_station_id("station_id").alias("station_id"), F.col("requested_at").cast("timestamp_ntz").alias("moment"))
    known = fc.model_dictionary(spark, model).select("station_id", F.lit(True).alias("known"))
    asked = asked.join(known, "station_id", "left")
    history = latest_rows(asked.where("known"), snapshots, "station_id", "last_updated", ["num_bikes_available", "num_docks_available"], 4)
    found = asked.join(history, ["station_id", "moment"], "left")
    lags = {f"lag_{k}": F.get("latest", F.lit(k))["num_bikes_available"].cast("double") for k in (1, 2, 3)}
    missing = F.lit(False)
    for name in lags:
        missing = missing | F.col(name).isNull()
    status = (
        F.when(F.col("station_id").isNull(), INVALID).when(F.col("known").isNull(), UNKNOWN).when(missing, NO_HISTORY).otherwise(OK)
    )
    newest = F.get("latest", F.lit(0))
    inputs = found.withColumns(lags | {c: newest[c] for c in ("last_updated", "num_docks_available")}).withColumn("status", status)
    # Rows that aren't 'ok' pass through the model with placeholder inputs, so nothing is joined back.
    ok, any_time = F.col("status") == OK, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    filled = {"station_id": F.lit(fc.model_labels(model)[0]), "last_updated": any_time} | {c: F.lit(0.0) for c in lags}
    ready = inputs.withColumns({c: F.when(ok, F.col(c)).otherwise(x) for c, x in filled.items()})
    scored = fc.predict(model, with_calendar(ready, "last_updated"))
    shown = ("last_updated", "num_docks_available", *lags, "prediction")
    return scored.select("request_id", "status", *[F.when(ok, F.col(c)).alias(c) for c in shown])


def forecast_requests_from_history(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Forecasts each request's station at its moment, without inputs from the caller."""
    run = ForecastRun(spark, root, cfg)
    _, path = main_forecaster(run)
    return score_from_history(fc.load_model(path), run.requests, run.clean)


def empty_station_warning_quality(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per station, how often forecaster and persistence warn of no bikes, and how often rightly.

    A forecast below 0.5 warns; the warning is a hit if no bikes were there six snapshots on.
    """
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run)
    empty = F.col("target") == 0
    counts = [F.count(F.lit(1)).alias("n_rows"), F.count_if(empty).alias("n_empty")]
    for name, forecast in (("persistence", "lag_1"), ("model", "prediction")):
        warns = F.col(forecast) < 0.5
        counts += [F.count_if(warns).alias(f"{name}_warnings"), F.count_if(warns & empty).alias(f"{name}_hits")]
    return test_predictions(run, model).groupBy("station_id").agg(*counts)


# Tuning -------------------------------------------------------------------


def candidates(run: ForecastRun) -> list[tuple[int, fc.TreeParams]]:
    """The tuning candidates, in trial order (a short parameter list)."""
    rows = run.grid.orderBy("candidate").collect()
    return [
        (r["candidate"], fc.TreeParams(r["n_estimators"], r["learning_rate"], r["max_depth"], run.cfg.seed))
        for r in rows
    ]


def _fit_each(run: ForecastRun, tried: list[tuple[int, fc.TreeParams]], fit: Callable[[fc.TreeParams], fc.Forecaster]) -> dict[fc.TreeParams, fc.Forecaster]:
    """The models of all candidates, fitted side by side; equal parameters are fitted once."""
    distinct = list(dict.fromkeys(params for _, params in tried))
    return dict(zip(distinct, each_at_once(run.spark, fit, distinct)))


def _holdout(run: ForecastRun) -> DataFrame:
    return written(feat.ordered_holdout(feat.numbered_rows(run.train_table), run.cfg.holdout_fraction), "holdout")


def grid_results(run: ForecastRun) -> DataFrame:
    """Holdout MAE of every candidate (fits are cached in the model store)."""
    spark = run.spark
    held = _holdout(run)
    labels = _labels(run.dictionary)
    train_part = held.where(F.col("split") == "train").select(*FEATURE_TABLE_COLUMNS)
    validate = held.where(F.col("split") == "validate").select(*FEATURE_TABLE_COLUMNS)
    tried = candidates(run)
    models = _fit_each(
        run, tried, lambda params: fc.stored_forecaster(spark, run.root, "holdout", params, run.cfg, lambda: (train_part, labels))[0]
    )
    rows = []
    for cand, params in tried:
        err = metrics.error_summary(fc.predict(models[params], validate), "prediction").select("mae").first()
        rows.append((cand, params.n_estimators, params.learning_rate, params.max_depth, err["mae"]))
    return spark.createDataFrame(
        rows, "candidate int, n_estimators int, learning_rate double, max_depth int, mae double"
    )


def grid_search_candidates(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each tuning candidate fitted on the ordered holdout's training part, with its validation MAE."""
    return grid_results(ForecastRun(spark, root, cfg))


def pick_best(results: DataFrame) -> DataFrame:
    """The candidate with the lowest MAE; the smaller candidate number wins a tie."""
    return results.orderBy(F.col("mae").asc(), F.col("candidate").asc()).limit(1)


def best_candidate(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The tuning candidate with the lowest holdout MAE."""
    return pick_best(grid_results(ForecastRun(spark, root, cfg)))


def best_params(run: ForecastRun) -> fc.TreeParams:
    return _params(run, pick_best(grid_results(run)).first())


def _params(run: ForecastRun, best: Row) -> fc.TreeParams:
    return fc.TreeParams(best["n_estimators"], best["learning_rate"], best["max_depth"], run.cfg.seed)


def _folds(run: ForecastRun) -> tuple[DataFrame, DataFrame]:
    folds = feat.year_folds(run.train_table, run.cfg.fold_fit_year, run.cfg.fold_validate_year)
    fit = folds.where(F.col("fold") == "fit").select(*FEATURE_TABLE_COLUMNS)
    val = folds.where(F.col("fold") == "validate").select(*FEATURE_TABLE_COLUMNS)
    return fit, val


def year_fold_model(run: ForecastRun, params: fc.TreeParams) -> fc.Forecaster:
    return _year_fold_model(run, params, _folds(run)[0], _labels(run.dictionary))


def _year_fold_model(run: ForecastRun, params: fc.TreeParams, fit: DataFrame, labels: list[str]) -> fc.Forecaster:
    model, _ = fc.stored_forecaster(run.spark, run.root, "yearfold", params, run.cfg, lambda: (fit, labels))
    return model


def validate_by_year(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Best candidate fitted on 2021 feature rows and measured on 2022 rows."""
    return _validate_by_year(ForecastRun(spark, root, cfg))


def _validate_by_year(run: ForecastRun, params: fc.TreeParams | None = None) -> DataFrame:
    fit, val = _folds(run)
    model = year_fold_model(run, params or best_params(run))
    err = metrics.error_summary(fc.predict(model, val), "prediction").select(
        F.col("n_rows").alias("n_validate"), "mae", "rmse"
    )
    return count_row(n_fit=fit).crossJoin(err)


def generalization_gap(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Training and validation MAE of the year-fold model, and their difference."""
    return _generalization_gap(ForecastRun(spark, root, cfg))


def _generalization_gap(run: ForecastRun, params: fc.TreeParams | None = None) -> DataFrame:
    fit, val = _folds(run)
    model = year_fold_model(run, params or best_params(run))
    tr = metrics.error_summary(fc.predict(model, fit), "prediction").select(F.col("mae").alias("train_mae"))
    va = metrics.error_summary(fc.predict(model, val), "prediction").select(F.col("mae").alias("val_mae"))
    return tr.crossJoin(va).withColumn("gap", F.col("val_mae") - F.col("train_mae"))


def grid_search_by_year(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every candidate fitted on the 2021 fold and ranked by its MAE on 2022."""
    run = ForecastRun(spark, root, cfg)
    fit, val = _folds(run)
    labels = _labels(run.dictionary)
    tried = candidates(run)
    models = _fit_each(run, tried, lambda params: _year_fold_model(run, params, fit, labels))
    rows = []
    for cand, params in tried:
        e = metrics.error_summary(fc.predict(models[params], val), "prediction").first()
        rows.append((cand, params.n_estimators, params.learning_rate, params.max_depth, e["mae"], e["rmse"]))
    res = spark.createDataFrame(
        rows, "candidate int, n_estimators int, learning_rate double, max_depth int, mae double, rmse double"
    )
    # Three candidates: ranking them needs no partitioning.
    w = Window.orderBy(F.col("mae").asc(), F.col("candidate").asc())
    return res.withColumn("rank", F.row_number().over(w).cast("int"))


def retrain_with_best_params(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The forecaster refitted on all training features with the tuned parameters."""
    run = ForecastRun(spark, root, cfg)
    model, _ = main_forecaster(run, best_params(run))
    return test_predictions(run, model).select(*PREDICTION_COLUMNS)


BACKTEST_ORIGINS = (datetime(2022, 1, 1), datetime(2022, 4, 1), datetime(2022, 7, 1), datetime(2022, 10, 1))
BACKTEST_END = datetime(2023, 1, 1)
BACKTEST_START = datetime(2021, 1, 1)


def rolling_origin_backtest(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Refits at each quarter of 2022 on all earlier training features and scores that quarter."""
    run = ForecastRun(spark, root, cfg)
    labels = _labels(run.dictionary)
    params = default_params(run)
    ends = list(BACKTEST_ORIGINS[1:]) + [BACKTEST_END]
    table = run.train_table

    def fitted(origin: datetime) -> fc.Forecaster:
        fit = in_time_range(table, BACKTEST_START, origin)
        return fc.stored_forecaster(spark, root, f"backtest-{origin:%Y%m%d}", params, run.cfg, lambda: (fit, labels))[0]

    parts = []
    for origin, end, model in zip(BACKTEST_ORIGINS, ends, each_at_once(spark, fitted, BACKTEST_ORIGINS)):
        fit = in_time_range(table, BACKTEST_START, origin)
        score = in_time_range(table, origin, end)
        scored = fc.predict(model, score)
        summary = scored.agg(
            F.count(F.lit(1)).alias("n_score"),
            F.avg(F.abs(F.col("target") - F.col("prediction"))).alias("mae"),
            F.sqrt(F.avg((F.col("target") - F.col("prediction")) ** 2)).alias("rmse"),
            F.avg(F.abs(F.col("target") - F.col("lag_1"))).alias("persistence_mae"),
        )
        origin_lit = F.lit(origin.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        parts.append(
            count_row(n_fit=fit).crossJoin(summary).withColumn("origin", origin_lit)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("origin", "n_fit", F.col("n_score").cast("bigint"), "mae", "rmse", "persistence_mae")


def train_all_station_forecaster(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """One forecaster over every training station; scores test rows of those stations."""
    run = ForecastRun(spark, root, cfg)
    labels = _labels(run.all_station_dictionary)
    model, _ = fc.stored_forecaster(
        spark, root, "all-stations", default_params(run), run.cfg, lambda: (run.all_station_features, labels)
    )
    test_rows = restrict_to_stations(run.test_rows, run.all_station_dictionary)
    test = feat.build_features(test_rows, run.all_station_dictionary, run.cfg)
    return fc.predict(model, test).select(*PREDICTION_COLUMNS)


def train_evaluate_forecaster(spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The whole job: select, build features, train, evaluate against persistence, save, tune, validate.

    Writes the model (with its dictionary) and the test predictions, and returns
    a summary with one row per reported figure: (step, metric, value).
    """
    run = ForecastRun(spark, root, cfg)
    # Counted first, so that the fits below, which run side by side, find the tables written.
    counts = count_row(n_stations=run.stations, n_train=run.train_table, n_test=run.test_table).first()
    (model, model_path), grid = each_at_once(spark, lambda part: part(run), [main_forecaster, grid_results])
    scored = test_predictions(run, model)
    pred_path = export_predictions(scored, fresh_dir(spark, "predictions"))
    model_err = metrics.error_summary(scored, "prediction").first()
    base_err = metrics.error_summary(run.test_table, "lag_1").first()
    best = pick_best(grid).first()
    fold = _validate_by_year(run, _params(run, best)).first()
    gap = _generalization_gap(run, _params(run, best)).first()
    figures = [
        ("select", "n_stations", float(counts["n_stations"])),
        ("features", "n_train", float(counts["n_train"])),
        ("features", "n_test", float(counts["n_test"])),
        ("evaluate", "model_mae", model_err["mae"]),
        ("evaluate", "model_rmse", model_err["rmse"]),
        ("baseline", "persistence_mae", base_err["mae"]),
        ("baseline", "persistence_rmse", base_err["rmse"]),
        ("tune", "best_candidate", float(best["candidate"])),
        ("tune", "best_holdout_mae", best["mae"]),
        ("validate", "year_fold_mae", fold["mae"]),
        ("validate", "year_fold_rmse", fold["rmse"]),
        ("validate", "generalization_gap", gap["gap"]),
    ]
    out = spark.createDataFrame(figures, "step string, metric string, value double")
    return out.withColumn("model_path", F.lit(model_path)).withColumn("predictions_path", F.lit(pred_path))
