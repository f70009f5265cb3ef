"""The bike-count forecaster: one gradient-boosted regression tree model for all stations.

A model holds the station dictionary it was trained with and its trees, and is saved
with both. The trees see nine inputs in their fixed order:

    hour, dayofweek, month, weekend (1/0), num_docks_available (-1 when null),
    station_encoded, lag_1, lag_2, lag_3

The label is the bike count six snapshots ahead; the loss is squared error.
Training is distributed (``dockcast.model.boosting``), so it runs on any number of executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.config import FEATURE_COLUMNS, ForecastConfig
from dockcast.model.boosting import Tree, fit_trees, forecast
from dockcast.operators.features import dictionary_frame
from dockcast.operators.selection import require_rows
from dockcast.session import input_key, path_exists, store_dir, write_marker

CODE_COL = "_station_code"
PREDICTION = "prediction"
# Part of every stored model's key: raise it when ingest rules, features or the fit change.
PIPELINE_VERSION = 3


@dataclass(frozen=True)
class TreeParams:
    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 10
    seed: int = 42

    def key(self) -> str:
        return f"t{self.n_estimators}_r{self.learning_rate}_d{self.max_depth}_s{self.seed}"


@dataclass(frozen=True)
class Forecaster:
    """A trained model: the station ids it knows, in code order, and its trees."""

    labels: list[str]
    trees: list[Tree]


def _inputs() -> dict[str, Column]:
    """The nine inputs as doubles, in model order."""
    cols = {c: F.col(c) for c in FEATURE_COLUMNS} | {"station_encoded": F.col(CODE_COL), "weekend": F.col("weekend").cast("int")}
    cols["num_docks_available"] = F.coalesce(F.col("num_docks_available").cast("double"), F.lit(-1.0))
    return {c: x.cast("double") for c, x in cols.items()}


def _coded(rows: DataFrame, labels: list[str]) -> DataFrame:
    """Adds the code of each row's station; an unknown station makes the job fail."""
    return StringIndexerModel.from_labels(labels, inputCol="station_id", outputCol=CODE_COL, handleInvalid="error").transform(rows)


def fit_forecaster(features: DataFrame, labels: list[str], params: TreeParams) -> Forecaster:
    """Fits the forecaster on a feature table (label: ``target``)."""
    inputs = [x.alias(c) for c, x in _inputs().items()]
    data = _coded(features, labels).select(*inputs, "target").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_rows(data, "training features")
        return Forecaster(labels, fit_trees(data, FEATURE_COLUMNS, "target", params.n_estimators, params.learning_rate, params.max_depth))
    finally:
        data.unpersist()


def predict(model: Forecaster, rows: DataFrame, name: str = PREDICTION) -> DataFrame:
    """Adds the model's forecast as ``name``; helper columns are dropped.

    An existing ``prediction`` column (say, of another model) is kept as it is.
    """
    held = "_held_prediction"
    clash = name != PREDICTION and PREDICTION in rows.columns
    if clash:
        rows = rows.withColumnRenamed(PREDICTION, held)
    trees = [(*t.arrays(), np.array(t.value)) for t in model.trees]

    @F.pandas_udf("double")
    def predicted(*inputs: pd.Series) -> pd.Series:
        x = np.array([c.to_numpy("float64") for c in inputs])
        if np.isnan(x).any():
            raise ValueError("a model input is null or NaN")
        return pd.Series(forecast(trees, x))

    out = _coded(rows, model.labels).withColumn(name, predicted(*_inputs().values())).drop(CODE_COL)
    return out.withColumnRenamed(held, PREDICTION) if clash else out


def model_labels(model: Forecaster) -> list[str]:
    """The station ids the model knows, in code order."""
    return list(model.labels)


def model_dictionary(spark: SparkSession, model: Forecaster) -> DataFrame:
    """(station_id, station_encoded) of the model's own dictionary."""
    return dictionary_frame(spark, model_labels(model))


def save_model(model: Forecaster, path: str) -> str:
    """Writes the dictionary and the trees (one row each, nodes as arrays) below ``path``."""
    spark = SparkSession.active()
    trees = pa.Table.from_pylist([{"tree": i} | asdict(t) for i, t in enumerate(model.trees)])
    spark.createDataFrame(trees).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
    model_dictionary(spark, model).coalesce(1).write.mode("overwrite").parquet(f"{path}/stations")
    return path


def load_model(path: str) -> Forecaster:
    spark = SparkSession.active()
    stations = spark.read.parquet(f"{path}/stations").orderBy("station_encoded").collect()
    trees = spark.read.parquet(f"{path}/trees").orderBy("tree").drop("tree").toArrow().to_pylist()
    return Forecaster([r.station_id for r in stations], [Tree(**t) for t in trees])


def feature_importances(spark: SparkSession, model: Forecaster) -> DataFrame:
    """Importance of each of the nine inputs: the gain of its splits in all trees, summing to 1."""
    gains = np.zeros(len(FEATURE_COLUMNS))
    for t in model.trees:
        np.add.at(gains, t.feature, t.gain)
    shares = gains / (gains.sum() or 1.0)
    rows = [(c, i, float(shares[i])) for i, c in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "input_name string, input_index int, importance double")


def stored_forecaster(
    spark: SparkSession,
    root: str,
    name: str,
    params: TreeParams,
    cfg: ForecastConfig,
    train: Callable[[], tuple[DataFrame, list[str]]],
) -> tuple[Forecaster, str]:
    """The model ``name`` for these inputs and settings, trained once and kept in the model store.

    ``train()`` returns the feature table and dictionary labels to fit on; it
    is called only when the store lacks a complete model. The model is always
    returned as read back from storage.
    """
    inputs = [f"{root}/{table}.parquet" for table in ("bike_status", "status_files", "station_info")]
    key = input_key(spark, inputs, (PIPELINE_VERSION, name, params, cfg))
    path = store_dir(spark, "models", f"{name}-{params.key()}-{key}")
    marker = path + "/_COMPLETE"
    if not path_exists(spark, marker + "/_SUCCESS"):
        features, labels = train()
        save_model(fit_forecaster(features, labels, params), path + "/model")
        write_marker(spark, marker, params.key())
    return load_model(path + "/model"), path + "/model"
