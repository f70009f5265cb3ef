"""One run of the forecasting job over a folder of tables.

``ForecastRun`` builds, lazily and once, the DataFrames every job derives from
the raw tables: the validated snapshot rows, the training and test splits, the
station selection, the station dictionary and the two feature tables. Each job
of ``dockcast.plans`` is a function ``(spark, root) -> DataFrame`` that opens a
run and reads what it needs from it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.config import DEFAULT, ForecastConfig
from dockcast.operators import features as feat
from dockcast.operators import selection as sel
from dockcast.session import written
from dockcast.sources import snapshots as snaps
from dockcast.sources import tables


class ForecastRun:
    def __init__(self, spark: SparkSession, root: str, cfg: ForecastConfig = DEFAULT):
        self.spark = spark
        self.root = root
        self.cfg = cfg

    # Raw tables -----------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return tables.raw_status(self.spark, self.root)

    @cached_property
    def files(self) -> DataFrame:
        return tables.status_files(self.spark, self.root)

    @cached_property
    def info(self) -> DataFrame:
        return tables.station_info(self.spark, self.root)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.forecast_requests(self.spark, self.root)

    @cached_property
    def grid(self) -> DataFrame:
        return tables.tuning_grid(self.spark, self.root)

    # Validated snapshots ----------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        """Every snapshot line, parsed once for the folder and read from storage."""
        return snaps.stored_rows(self.spark, self.root, self.raw, self.files)

    @cached_property
    def clean_lines(self) -> DataFrame:
        return self.classified.where(F.col("state") == snaps.CLEAN)

    @cached_property
    def clean(self) -> DataFrame:
        return self.clean_lines.select(*snaps.CLEAN_COLUMNS)

    @cached_property
    def rejected(self) -> DataFrame:
        return self.classified.where(F.col("state") == snaps.REJECTED)

    @cached_property
    def train_rows(self) -> DataFrame:
        return sel.training_split(self.clean, self.files, self.cfg)

    @cached_property
    def test_rows(self) -> DataFrame:
        return sel.test_split(self.clean, self.files, self.cfg)

    # Selection --------------------------------------------------------------
    @cached_property
    def activity(self) -> DataFrame:
        return sel.station_activity(self.train_rows)

    @cached_property
    def top_stations(self) -> DataFrame:
        return sel.top_active_stations(self.activity, self.cfg.n_stations)

    @cached_property
    def stations(self) -> DataFrame:
        """The selection (station_id, rank), computed once and written."""
        if self.cfg.postal_code is not None:
            chosen = sel.stations_by_postal_code(self.info, self.cfg.postal_code, self.cfg.info_year)
        else:
            chosen = self.top_stations.select("station_id", "rank")
        return sel.require_rows(written(chosen, "stations"), "station selection")

    @cached_property
    def selected_train_rows(self) -> DataFrame:
        return sel.restrict_to_stations(self.train_rows, self.stations)

    @cached_property
    def selected_test_rows(self) -> DataFrame:
        return sel.restrict_to_stations(self.test_rows, self.stations)

    # Features ---------------------------------------------------------------
    @cached_property
    def dictionary(self) -> DataFrame:
        return feat.fit_station_dictionary(self.selected_train_rows)

    @cached_property
    def train_features(self) -> DataFrame:
        return feat.build_features(self.selected_train_rows, self.dictionary, self.cfg)

    @cached_property
    def test_features(self) -> DataFrame:
        return feat.build_features(self.selected_test_rows, self.dictionary, self.cfg)

    @cached_property
    def train_table(self) -> DataFrame:
        """The training features, written once for jobs that read them several times."""
        return sel.require_rows(written(self.train_features, "training_features"), "training features")

    @cached_property
    def test_table(self) -> DataFrame:
        """The test features, written once for jobs that read them several times."""
        return sel.require_rows(written(self.test_features, "test_features"), "test features")

    @cached_property
    def numbered(self) -> DataFrame:
        return feat.numbered_rows(self.train_features)

    @cached_property
    def all_station_dictionary(self) -> DataFrame:
        return feat.fit_station_dictionary(self.train_rows)

    @cached_property
    def all_station_features(self) -> DataFrame:
        return feat.build_features(self.train_rows, self.all_station_dictionary, self.cfg)


def count_row(**counts: DataFrame) -> DataFrame:
    """One row with the row count of each named frame, as BIGINT columns."""
    first, *rest = counts.items()
    out = first[1].agg(F.count(F.lit(1)).cast("bigint").alias(first[0]))
    for name, df in rest:
        out = out.crossJoin(df.agg(F.count(F.lit(1)).cast("bigint").alias(name)))
    return out
