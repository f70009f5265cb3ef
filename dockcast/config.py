"""Default parameters of the forecasting job.

These are the values the job uses unless a caller overrides them: the years
whose snapshot files train and test the model, the test period, how many
stations are modelled, the forecast horizon and the regressor's settings.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class ForecastConfig:
    # Years matched against snapshot file names for the training and test splits.
    train_years: tuple[str, ...] = ("2021", "2022")
    test_years: tuple[str, ...] = ("2023", "2024")
    # Half-open test period [test_start, test_end), UTC wall time.
    test_start: datetime = datetime(2023, 1, 1)
    test_end: datetime = datetime(2024, 4, 1)
    # Station selection: a postal code, or else the n most active stations.
    postal_code: str | None = None
    info_year: int = 2022
    n_stations: int = 100
    # Features: bike counts 1..3 snapshots back, target 6 snapshots ahead.
    lags: tuple[int, ...] = (1, 2, 3)
    horizon: int = 6
    # Gradient-boosted trees.
    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 10
    seed: int = 42
    # Tuning holdout and year fold.
    holdout_fraction: float = 0.2
    fold_fit_year: int = 2021
    fold_validate_year: int = 2022
    # Trace chart defaults.
    trace_index: int = 1
    trace_start: datetime = datetime(2023, 2, 1)
    trace_end: datetime = datetime(2023, 2, 8)


DEFAULT = ForecastConfig()

# The nine model inputs, in the order the model sees them.
FEATURE_COLUMNS = (
    "hour",
    "dayofweek",
    "month",
    "weekend",
    "num_docks_available",
    "station_encoded",
    "lag_1",
    "lag_2",
    "lag_3",
)

# Columns of a feature table.
FEATURE_TABLE_COLUMNS = (
    "station_id",
    "num_bikes_available",
    "num_docks_available",
    "last_updated",
    "station_encoded",
    "hour",
    "dayofweek",
    "month",
    "weekend",
    "lag_1",
    "lag_2",
    "lag_3",
    "target",
)
