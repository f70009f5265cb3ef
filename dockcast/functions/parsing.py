"""Column expressions that turn raw CSV cell text into typed values.

Every function here returns a ``Column`` built from built-in Spark SQL
functions, so the parsing runs inside whole-stage code generation on the
executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text: optional sign, digits with an optional fraction, optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Station ids written as a whole number: digits, optionally followed by '.' and zeros.
WHOLE_ID_TEXT = r"^[0-9]+(\.0*)?$"

# Cell texts that mean "no value" in a count column (compared upper-cased, after trimming).
NULL_COUNT_WORDS = ["", "NA", "NAN", "NULL", "N/A"]

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_value(c: str | Column) -> Column:
    """The double value of numeric text (after trimming), else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def is_null_count(c: str | Column) -> Column:
    """True for a missing count: null, blank, NA, NaN, NULL or N/A in any case."""
    x = _col(c)
    return x.isNull() | F.upper(F.trim(x)).isin(NULL_COUNT_WORDS)


def normalize_station_id(c: str | Column) -> Column:
    """Canonical station id text.

    Trims the text; whole-number text loses its leading zeros and a trailing
    '.0' ('0123', '123.0' and ' 123 ' all give '123'). Other text stays trimmed.
    Null or blank input gives null.
    """
    t = F.trim(_col(c))
    whole = F.regexp_replace(F.regexp_replace(t, r"\.0*$", ""), r"^0+([0-9])", "$1")
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).when(
        t.rlike(WHOLE_ID_TEXT), whole
    ).otherwise(t)


def epoch_to_wall_time(seconds: str | Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of epoch seconds, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(seconds), epoch)


def file_name(path: str | Column) -> Column:
    """Last segment of a '/'-separated path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def with_calendar(df, ts: str = "last_updated"):
    """Adds hour, dayofweek (Monday 0), month and weekend from a wall-clock time."""
    t = F.col(ts)
    return (
        df.withColumn("hour", F.hour(t))
        .withColumn("dayofweek", F.weekday(t))
        .withColumn("month", F.month(t))
        .withColumn("weekend", F.weekday(t) >= 5)
    )


def month_text(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")
