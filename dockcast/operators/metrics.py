"""Error and correlation summaries, as aggregations that combine partially per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_summary(
    df: DataFrame, prediction: str, label: str = "target", keys: Sequence[str] = ()
) -> DataFrame:
    """n_rows, mae and rmse of ``prediction`` against ``label``, per ``keys`` (or overall)."""
    err = F.col(label) - F.col(prediction)
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def require_counted(summary: DataFrame, what: str) -> DataFrame:
    """``summary``, failing when it is computed over no rows."""
    none = F.raise_error(F.lit(f"no rows: {what}"))
    return summary.withColumn("n_rows", F.when(F.col("n_rows") == 0, none).otherwise(F.col("n_rows")).cast("bigint"))


def model_vs_persistence(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n_rows, model_mae (prediction) and persistence_mae (lag_1) per ``keys``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg(F.abs(F.col("target") - F.col("prediction"))).alias("model_mae"),
        F.avg(F.abs(F.col("target") - F.col("lag_1"))).alias("persistence_mae"),
    )


def pearson_by(df: DataFrame, x: str, y: str, keys: Sequence[str]) -> DataFrame:
    """n_pairs and Pearson correlation per group; null when either side has no variance."""
    spread = F.stddev_pop(x) * F.stddev_pop(y)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        # ``corr`` fails on a constant side in ANSI mode.
        F.try_divide(F.covar_pop(x, y), spread).alias("pearson"),
    )
