"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _cell(v) -> str:
    if v is None or v is pd.NaT:
        return "NULL"
    if isinstance(v, float) and math.isnan(v):
        return "NULL"
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_cell(x) for x in v])
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = round(float(v), 6)
        return str(int(f)) if f.is_integer() else repr(f)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        text = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return text[:-9] if text.endswith(" 00:00:00") else text
    try:
        if pd.isna(v):
            return "NULL"
    except (TypeError, ValueError):
        pass
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy().astype(object)
    for c in out.columns:
        out[c] = [_cell(v) for v in out[c]]
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> tuple[bool, str]:
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return False, f"columns {list(spark_pdf.columns)} != {list(duck_pdf.columns)}"
    a, b = canonical(spark_pdf), canonical(duck_pdf)
    if len(a) != len(b):
        return False, f"row counts {len(a)} != {len(b)}"
    if a.equals(b):
        return True, ""
    m = a.merge(b, how="outer", indicator=True)
    return False, m[m["_merge"] != "both"].head(10).to_string()
