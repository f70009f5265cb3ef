"""Feature tables for the forecaster: calendar fields, lagged counts and the target.

For each station, rows are put in series order (time, then bikes, then docks,
nulls first). ``lag_k`` is the bike count k rows earlier and ``target`` the count
``horizon`` rows later in the same station and split, whatever the time gap.
Rows missing a lag or the target are dropped; a null count in the row itself
stays. A station of n rows without nulls therefore yields max(0, n - 9) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.feature import StringIndexer

from dockcast.config import DEFAULT, FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS, ForecastConfig
from dockcast.functions.parsing import with_calendar
from dockcast.operators.ordering import global_positions
from dockcast.operators.selection import series_order
from dockcast.operators.series import add_offsets, day_bucket


def offsets_for(cfg: ForecastConfig = DEFAULT, horizon: int | None = None) -> dict:
    h = cfg.horizon if horizon is None else horizon
    spec = {f"lag_{k}": ("num_bikes_available", -k) for k in cfg.lags}
    spec["target"] = ("num_bikes_available", h)
    return spec


def with_lags_and_target(rows: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Adds lag_1..lag_3 and target (as doubles) without dropping any row."""
    spec = offsets_for(cfg)
    d = add_offsets(rows, "station_id", series_order(), day_bucket("last_updated"), spec)
    for name in spec:
        d = d.withColumn(name, F.col(name).cast("double"))
    return d


def fit_station_dictionary(rows: DataFrame) -> DataFrame:
    """Station dictionary of a split: distinct ids numbered from 0 in string order.

    The distinct ids are computed by a distributed aggregation; only the
    dictionary itself (one entry per station) is gathered, as a model needs it.
    """
    indexer = StringIndexer(
        inputCol="station_id", outputCol="_code", stringOrderType="alphabetAsc"
    ).fit(rows.select("station_id"))
    return dictionary_frame(rows.sparkSession, indexer.labelsArray[0])


def dictionary_frame(spark: SparkSession, labels) -> DataFrame:
    """(station_id, station_encoded) rows for a list of labels in code order."""
    return spark.createDataFrame(
        [(s, i) for i, s in enumerate(labels)], "station_id string, station_encoded int"
    )


def encode_stations(df: DataFrame, dictionary: DataFrame, *, strict: bool = True) -> DataFrame:
    """Adds station_encoded from the dictionary.

    With ``strict`` a station the dictionary lacks makes the job fail when the
    rows are computed; otherwise such rows are dropped.
    """
    joined = df.join(dictionary, "station_id", "left")
    if strict:
        code = F.when(
            F.col("station_encoded").isNull(),
            F.raise_error(F.concat(F.lit("station unknown to the dictionary: "), F.col("station_id"))),
        ).otherwise(F.col("station_encoded"))
        return joined.withColumn("station_encoded", code.cast("int"))
    return joined.where(F.col("station_encoded").isNotNull())


FEATURE_TABLE_SCHEMA = (
    "station_id string, num_bikes_available int, num_docks_available int, last_updated timestamp_ntz, "
    "station_encoded int, hour int, dayofweek int, month int, weekend boolean, lag_1 double, "
    "lag_2 double, lag_3 double, target double"
)


def build_features_uncoded(rows: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Feature rows of one split without station codes (codes are applied when read)."""
    d = with_lags_and_target(
        rows.select("station_id", "num_bikes_available", "num_docks_available", "last_updated"), cfg
    )
    d = d.dropna(subset=[f"lag_{k}" for k in cfg.lags] + ["target"])
    d = with_calendar(d, "last_updated")
    return d.select(*[c for c in FEATURE_TABLE_COLUMNS if c != "station_encoded"])


def build_features(
    rows: DataFrame, dictionary: DataFrame, cfg: ForecastConfig = DEFAULT, *, strict: bool = True
) -> DataFrame:
    """The feature table of one split (columns of ``FEATURE_TABLE_COLUMNS``)."""
    d = with_lags_and_target(rows.select("station_id", "num_bikes_available", "num_docks_available", "last_updated"), cfg)
    need = [f"lag_{k}" for k in cfg.lags] + ["target"]
    d = d.dropna(subset=need)
    d = with_calendar(d, "last_updated")
    d = encode_stations(d, dictionary, strict=strict)
    return d.select(*FEATURE_TABLE_COLUMNS)


def design_matrix(features: DataFrame) -> DataFrame:
    """The nine inputs as an array of doubles in model order, and the label.

    weekend becomes 1/0 and a null dock count -1, as the learner rejects nulls.
    """
    cols = []
    for c in FEATURE_COLUMNS:
        x = F.col(c).cast("double")
        if c == "num_docks_available":
            x = F.coalesce(x, F.lit(-1.0))
        cols.append(x)
    return features.select(
        "station_id",
        "last_updated",
        F.array(*cols).alias("features"),
        F.col("target").alias("label"),
    )


def numbered_rows(features: DataFrame) -> DataFrame:
    """Feature rows numbered from 0 by station id as text, then series order.

    Rows tied in series order are interchangeable; they are further ordered by
    their lags and target so that the numbering is reproducible.
    """
    extra = [F.col(c).asc_nulls_first() for c in ("lag_1", "lag_2", "lag_3", "target")]
    order = [F.col("station_id").asc()] + series_order() + extra
    return global_positions(features, order, "position")


def _tail_split(df: DataFrame, pos: str, fraction: float) -> DataFrame:
    """Adds split: rows whose ``pos`` is among the last ceil(fraction * n) validate."""
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.col("_n") - F.ceil(F.col("_n") * F.lit(fraction))
    return (
        df.crossJoin(F.broadcast(n))
        .withColumn("split", F.when(F.col(pos) >= cut, "validate").otherwise("train"))
        .drop("_n")
    )


def ordered_holdout(numbered: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Adds split: the last ceil(fraction * n) positions validate, the rest train.

    As positions follow station id first, this validates on the last stations,
    not the latest times.
    """
    return _tail_split(numbered, "position", fraction)


def time_ordered_holdout(numbered: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Adds split: the latest ceil(fraction * n) rows by (time, station, position) validate."""
    order = [F.col("last_updated"), F.col("station_id"), F.col("position")]
    ranked = global_positions(numbered, order, "_time_pos")
    return _tail_split(ranked, "_time_pos", fraction).drop("_time_pos")


def year_folds(features: DataFrame, fit_year: int = 2021, validate_year: int = 2022) -> DataFrame:
    """Adds fold: 'fit' for rows of ``fit_year``, 'validate' for ``validate_year``; others left out."""
    y = F.year("last_updated")
    return features.where(y.isin(fit_year, validate_year)).withColumn(
        "fold", F.when(y == fit_year, "fit").otherwise("validate")
    )
