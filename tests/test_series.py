"""The bucketed lag/lead operator equals a plain per-key window on awkward series."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from dockcast.operators.series import add_offsets, day_bucket


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    base = datetime(2022, 1, 1)
    # A hot key with many rows over many days, keys with one row per day or
    # less (buckets smaller than the offsets), repeated rows and null values.
    for key, n, step in [("hot", 3000, 97), ("sparse", 40, 86400 * 2), ("tiny", 2, 60), ("one", 1, 60)]:
        t = base
        for _ in range(n):
            t += timedelta(seconds=rng.randint(1, step))
            v = rng.choice([None, rng.randint(0, 30)]) if rng.random() < 0.05 else rng.randint(0, 30)
            rows.append((key, t, v))
            if rng.random() < 0.02:
                rows.append((key, t, v))
    return rows


def test_offsets_match_plain_window(spark):
    df = spark.createDataFrame(_rows(7), "k string, t timestamp_ntz, v int")
    order = [F.col("t").asc(), F.col("v").asc_nulls_first()]
    spec = {"lag_1": ("v", -1), "lag_3": ("v", -3), "lead_6": ("v", 6), "lead_12": ("v", 12)}
    got = add_offsets(df, "k", order, day_bucket("t"), spec, position="pos")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select(
        "k",
        "t",
        "v",
        F.lag("v", 1).over(w).alias("lag_1"),
        F.lag("v", 3).over(w).alias("lag_3"),
        F.lead("v", 6).over(w).alias("lead_6"),
        F.lead("v", 12).over(w).alias("lead_12"),
        (F.row_number().over(w) - 1).alias("pos"),
    )
    cols = ["k", "t", "v", "lag_1", "lag_3", "lead_6", "lead_12", "pos"]
    a = sorted(map(tuple, got.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, want.select(*cols).collect()), key=repr)
    assert a == b


def test_offsets_ignore_partitioning(spark):
    df = spark.createDataFrame(_rows(11), "k string, t timestamp_ntz, v int")
    order = [F.col("t").asc(), F.col("v").asc_nulls_first()]
    spec = {"lag_1": ("v", -1), "lead_6": ("v", 6)}
    one = add_offsets(df.repartition(1), "k", order, day_bucket("t"), spec)
    many = add_offsets(df.repartition(13), "k", order, day_bucket("t"), spec)
    key = ["k", "t", "v", "lag_1", "lead_6"]
    assert sorted(map(tuple, one.select(*key).collect()), key=repr) == sorted(
        map(tuple, many.select(*key).collect()), key=repr
    )
