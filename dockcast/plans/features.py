"""Jobs that build, number, split and describe the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.operators import features as feat
from dockcast.operators import metrics
from dockcast.operators import selection as sel
from dockcast.operators.series import add_offsets, day_bucket
from dockcast.operators.selection import series_order
from dockcast.plans.run import ForecastRun, count_row
from dockcast.plans.sql_common import FEATURES_CTE, with_ctes
from dockcast.session import written


def station_encoder(spark: SparkSession, root: str) -> DataFrame:
    """The station dictionary of the training split for the selected stations."""
    return ForecastRun(spark, root).dictionary


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar, lag and target features of the training split, written as a table."""
    run = ForecastRun(spark, root)
    return written(run.train_features, "training_features")


def test_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of the test period with the training dictionary, written as a table."""
    run = ForecastRun(spark, root)
    sel.require_rows(run.selected_test_rows, "test split")
    return written(run.test_features, "test_features")


def all_station_features(spark: SparkSession, root: str) -> DataFrame:
    """Training features for every station of the training split, written as a table."""
    run = ForecastRun(spark, root)
    return written(run.all_station_features, "all_station_features")


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The nine model inputs, in order, and the label of each training feature row."""
    return feat.design_matrix(ForecastRun(spark, root).train_features)


def numbered_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training feature rows numbered from 0 by station id text, then series order."""
    run = ForecastRun(spark, root)
    return run.numbered.select("position", "station_id", "last_updated", "lag_1", "target")


def ordered_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Unshuffled holdout: the last fifth of the numbered training rows validates."""
    run = ForecastRun(spark, root)
    return feat.ordered_holdout(run.numbered, run.cfg.holdout_fraction).select(
        "position", "station_id", "split"
    )


def time_ordered_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Holdout that validates on the latest fifth of training rows by time."""
    run = ForecastRun(spark, root)
    return feat.time_ordered_holdout(run.numbered, run.cfg.holdout_fraction).select(
        "position", "station_id", "last_updated", "split"
    )


def year_fold_split(spark: SparkSession, root: str) -> DataFrame:
    """Training feature rows of 2021 (fit) and 2022 (validate)."""
    run = ForecastRun(spark, root)
    return feat.year_folds(run.train_features, run.cfg.fold_fit_year, run.cfg.fold_validate_year).select(
        "station_id", "last_updated", "target", "fold"
    )


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Selected stations, training feature rows and test feature rows."""
    run = ForecastRun(spark, root)
    return count_row(n_stations=run.top_stations, n_train=run.train_features, n_test=run.test_features)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean docked bikes per UTC hour over the training feature rows."""
    rows = ForecastRun(spark, root).train_features
    return rows.groupBy("hour").agg(
        F.avg("num_bikes_available").alias("avg_bikes"), F.count(F.lit(1)).alias("n_rows")
    )


def calendar_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean docked bikes per weekday and hour over the training feature rows."""
    rows = ForecastRun(spark, root).train_features
    per = rows.groupBy("dayofweek", "hour").agg(
        F.avg("num_bikes_available").alias("avg_bikes"), F.count(F.lit(1)).alias("n_rows")
    )
    return per.select("dayofweek", "hour", (F.col("dayofweek") >= 5).alias("weekend"), "avg_bikes", "n_rows")


def persistence_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error of the persistence forecast (lag_1) over the test feature rows."""
    run = ForecastRun(spark, root)
    return metrics.require_counted(metrics.error_summary(run.test_features, "lag_1"), "test features")


def persistence_error_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Persistence error on the training and on the test feature rows."""
    run = ForecastRun(spark, root)
    train = run.train_features.withColumn("split", F.lit("train"))
    test = run.test_features.withColumn("split", F.lit("test"))
    both = train.unionByName(test)
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    per = metrics.error_summary(both, "lag_1", keys=["split"])
    return splits.join(per, "split", "left").select(
        "split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "mae", "rmse"
    )


def horizon_sweep_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Persistence error on the test split for targets 1 to 12 snapshots ahead."""
    run = ForecastRun(spark, root)
    horizons = list(range(1, 13))
    spec = {f"lag_{k}": ("num_bikes_available", -k) for k in run.cfg.lags}
    spec.update({f"t_{h}": ("num_bikes_available", h) for h in horizons})
    d = add_offsets(run.selected_test_rows, "station_id", series_order(), day_bucket(), spec)
    d = d.dropna(subset=[f"lag_{k}" for k in run.cfg.lags])
    # One row per (row, horizon); the aggregation is partial before the shuffle.
    long = d.select(
        F.col("lag_1").cast("double").alias("lag_1"),
        F.explode(
            F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"t_{h}").cast("double").alias("target")) for h in horizons])
        ).alias("h"),
    ).select("lag_1", "h.horizon", "h.target").where(F.col("target").isNotNull())
    return metrics.error_summary(long, "lag_1", keys=["horizon"]).select(
        F.col("horizon").cast("int"), "n_rows", "mae", "rmse"
    )


def target_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """How many minutes ahead the test rows' targets lie, and the persistence error by that time."""
    run = ForecastRun(spark, root)
    spec = feat.offsets_for(run.cfg)
    ahead = {"_then": ("last_updated", run.cfg.horizon)}
    rows = add_offsets(run.selected_test_rows, "station_id", series_order(), day_bucket(), spec | ahead).dropna(subset=list(spec))
    lead = F.floor(F.timestamp_diff("SECOND", F.col("last_updated"), F.col("_then")) / 60).cast("bigint")
    return metrics.error_summary(rows.withColumn("lead_minutes", lead), "lag_1", keys=["lead_minutes"]).select(
        "lead_minutes", "n_rows", F.col("mae").alias("persistence_mae")
    )


def feature_row_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per selected station: training rows, feature rows, rows lost for a lag, for the target."""
    run = ForecastRun(spark, root)
    d = feat.with_lags_and_target(
        run.selected_train_rows.select("station_id", "num_bikes_available", "num_docks_available", "last_updated"),
        run.cfg,
    )
    lags_ok = F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull() & F.col("lag_3").isNotNull()
    per = d.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lags_ok & F.col("target").isNotNull()).alias("n_features"),
        F.count_if(~lags_ok).alias("n_no_lag"),
        F.count_if(lags_ok & F.col("target").isNull()).alias("n_no_target"),
    )
    return run.top_stations.select("station_id").join(per, "station_id", "left").select(
        "station_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_rows", "n_features", "n_no_lag", "n_no_target"]],
    )


def lag_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of the target with each model input over training feature rows."""
    rows = ForecastRun(spark, root).train_features.withColumn(
        "weekend", F.col("weekend").cast("int")
    )
    inputs = ["hour", "dayofweek", "month", "weekend", "num_docks_available", "lag_1", "lag_2", "lag_3"]
    long = rows.select(
        F.col("target"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("input_name"), F.col(c).cast("double").alias("x")) for c in inputs])
        ).alias("p"),
    ).select("p.input_name", "p.x", "target").where(F.col("x").isNotNull() & F.col("target").isNotNull())
    per = metrics.pearson_by(long, "x", "target", ["input_name"])
    names = spark.createDataFrame([(c,) for c in inputs], "input_name string")
    return names.join(per, "input_name", "left").withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)).cast("bigint"))


def unseen_test_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations with test-split rows but no training-split row, with their test row count."""
    run = ForecastRun(spark, root)
    trained = run.train_rows.select("station_id").distinct()
    return (
        run.test_rows.join(trained, "station_id", "left_anti")
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_test_rows"))
    )


STATION_ENCODER_SQL = with_ctes(FEATURES_CTE, "SELECT * FROM dictionary")
TRAINING_FEATURES_SQL = with_ctes(FEATURES_CTE, "SELECT * FROM train_features")
TEST_FEATURES_SQL = with_ctes(FEATURES_CTE, "SELECT * FROM test_features")

DESIGN_MATRIX_SQL = with_ctes(
    FEATURES_CTE,
    """
SELECT station_id, last_updated,
       [CAST(hour AS DOUBLE), CAST(dayofweek AS DOUBLE), CAST(month AS DOUBLE),
        CASE WHEN weekend THEN 1.0 ELSE 0.0 END, coalesce(CAST(num_docks_available AS DOUBLE), -1.0),
        CAST(station_encoded AS DOUBLE), lag_1, lag_2, lag_3] AS features,
       target AS label
FROM train_features""",
)

_NUMBERED = """
, numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY station_id, last_updated, num_bikes_available NULLS FIRST,
                                  num_docks_available NULLS FIRST, lag_1, lag_2, lag_3, target) - 1 AS BIGINT) AS position,
         station_id, last_updated, lag_1, target, num_bikes_available, num_docks_available
  FROM train_features
)"""

NUMBERED_FEATURE_ROWS_SQL = with_ctes(
    FEATURES_CTE + _NUMBERED, "SELECT position, station_id, last_updated, lag_1, target FROM numbered"
)

ORDERED_HOLDOUT_SPLIT_SQL = with_ctes(
    FEATURES_CTE + _NUMBERED,
    """
SELECT position, station_id,
       CASE WHEN position >= (SELECT count(*) FROM numbered) - ceil(0.2 * (SELECT count(*) FROM numbered))
            THEN 'validate' ELSE 'train' END AS split
FROM numbered""",
)

TIME_ORDERED_HOLDOUT_SQL = with_ctes(
    FEATURES_CTE + _NUMBERED,
    """
SELECT position, station_id, last_updated,
       CASE WHEN row_number() OVER (ORDER BY last_updated, station_id, position) - 1
                 >= (SELECT count(*) FROM numbered) - ceil(0.2 * (SELECT count(*) FROM numbered))
            THEN 'validate' ELSE 'train' END AS split
FROM numbered""",
)

YEAR_FOLD_SPLIT_SQL = with_ctes(
    FEATURES_CTE,
    """
SELECT station_id, last_updated, target, CASE WHEN year(last_updated) = 2021 THEN 'fit' ELSE 'validate' END AS fold
FROM train_features WHERE year(last_updated) IN (2021, 2022)""",
)

DATASET_COUNTS_SQL = with_ctes(
    FEATURES_CTE,
    """
SELECT (SELECT count(*) FROM top_stations) AS n_stations, (SELECT count(*) FROM train_features) AS n_train,
       (SELECT count(*) FROM test_features) AS n_test""",
)

HOURLY_PROFILE_SQL = with_ctes(
    FEATURES_CTE,
    "SELECT hour, avg(num_bikes_available) AS avg_bikes, count(*) AS n_rows FROM train_features GROUP BY hour",
)

CALENDAR_PROFILE_SQL = with_ctes(
    FEATURES_CTE,
    """
SELECT dayofweek, hour, dayofweek >= 5 AS weekend, avg(num_bikes_available) AS avg_bikes, count(*) AS n_rows
FROM train_features GROUP BY dayofweek, hour""",
)

PERSISTENCE_BASELINE_METRICS_SQL = with_ctes(
    FEATURES_CTE,
    """
SELECT count(*) AS n_rows, avg(abs(target - lag_1)) AS mae, sqrt(avg((target - lag_1) ^ 2)) AS rmse
FROM test_features""",
)

PERSISTENCE_ERROR_BY_SPLIT_SQL = with_ctes(
    FEATURES_CTE,
    """
SELECT 'train' AS split, count(*) AS n_rows, avg(abs(target - lag_1)) AS mae,
       sqrt(avg((target - lag_1) ^ 2)) AS rmse FROM train_features
UNION ALL
SELECT 'test', count(*), avg(abs(target - lag_1)), sqrt(avg((target - lag_1) ^ 2)) FROM test_features""",
)

HORIZON_SWEEP_PERSISTENCE_SQL = with_ctes(
    FEATURES_CTE,
    """
, sweep AS (
  SELECT CAST(lag(num_bikes_available, 1) OVER w AS DOUBLE) AS lag_1,
         lag(num_bikes_available, 2) OVER w AS lag_2, lag(num_bikes_available, 3) OVER w AS lag_3,
         [lead(num_bikes_available, 1) OVER w, lead(num_bikes_available, 2) OVER w,
          lead(num_bikes_available, 3) OVER w, lead(num_bikes_available, 4) OVER w,
          lead(num_bikes_available, 5) OVER w, lead(num_bikes_available, 6) OVER w,
          lead(num_bikes_available, 7) OVER w, lead(num_bikes_available, 8) OVER w,
          lead(num_bikes_available, 9) OVER w, lead(num_bikes_available, 10) OVER w,
          lead(num_bikes_available, 11) OVER w, lead(num_bikes_available, 12) OVER w] AS t
  FROM test_rows WHERE station_id IN (SELECT station_id FROM top_stations)
  WINDOW w AS (PARTITION BY station_id ORDER BY last_updated, num_bikes_available NULLS FIRST,
               num_docks_available NULLS FIRST)
), flat AS (
  SELECT lag_1, CAST(h AS INTEGER) AS horizon, CAST(t[h] AS DOUBLE) AS target
  FROM sweep, range(1, 13) r(h)
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
)
SELECT horizon, count(*) AS n_rows, avg(abs(target - lag_1)) AS mae, sqrt(avg((target - lag_1) ^ 2)) AS rmse
FROM flat WHERE target IS NOT NULL GROUP BY horizon""",
)

TARGET_LEAD_TIMES_SQL = with_ctes(
    FEATURES_CTE,
    """
, ahead AS (
  SELECT lag(num_bikes_available, 1) OVER w AS a, lag(num_bikes_available, 2) OVER w AS b,
         lag(num_bikes_available, 3) OVER w AS c, lead(num_bikes_available, 6) OVER w AS target,
         epoch(lead(last_updated, 6) OVER w) - epoch(last_updated) AS seconds
  FROM test_rows WHERE station_id IN (SELECT station_id FROM top_stations)
  WINDOW w AS (PARTITION BY station_id ORDER BY last_updated, num_bikes_available NULLS FIRST,
               num_docks_available NULLS FIRST)
)
SELECT CAST(floor(seconds / 60) AS BIGINT) AS lead_minutes, count(*) AS n_rows, avg(abs(target - a)) AS persistence_mae
FROM ahead WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND target IS NOT NULL GROUP BY 1""",
)

FEATURE_ROW_LOSSES_SQL = with_ctes(
    FEATURES_CTE,
    """
SELECT s.station_id,
       CAST(count(l.station_id) AS BIGINT) AS n_rows,
       CAST(count(l.station_id) FILTER (WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
                                           AND target IS NOT NULL) AS BIGINT) AS n_features,
       CAST(count(l.station_id) FILTER (WHERE lag_1 IS NULL OR lag_2 IS NULL OR lag_3 IS NULL) AS BIGINT) AS n_no_lag,
       CAST(count(l.station_id) FILTER (WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
                                           AND target IS NULL) AS BIGINT) AS n_no_target
FROM top_stations s LEFT JOIN train_lagged l USING (station_id)
GROUP BY s.station_id""",
)

LAG_CORRELATION_SQL = with_ctes(
    FEATURES_CTE,
    """
, pairs AS (
  SELECT name AS input_name, x, target FROM (
    SELECT target, unnest([
      {'name': 'hour', 'x': CAST(hour AS DOUBLE)}, {'name': 'dayofweek', 'x': CAST(dayofweek AS DOUBLE)},
      {'name': 'month', 'x': CAST(month AS DOUBLE)},
      {'name': 'weekend', 'x': CASE WHEN weekend THEN 1.0 ELSE 0.0 END},
      {'name': 'num_docks_available', 'x': CAST(num_docks_available AS DOUBLE)},
      {'name': 'lag_1', 'x': lag_1}, {'name': 'lag_2', 'x': lag_2}, {'name': 'lag_3', 'x': lag_3}
    ], recursive := true) FROM train_features
  ) WHERE x IS NOT NULL AND target IS NOT NULL
)
SELECT input_name, count(*) AS n_pairs,
       CASE WHEN var_pop(x) > 0 AND var_pop(target) > 0 THEN corr(x, target) END AS pearson
FROM pairs GROUP BY input_name""",
)

UNSEEN_TEST_STATIONS_SQL = with_ctes(
    FEATURES_CTE,
    """
SELECT station_id, count(*) AS n_test_rows FROM test_rows
WHERE station_id NOT IN (SELECT station_id FROM train_rows) GROUP BY station_id""",
)
