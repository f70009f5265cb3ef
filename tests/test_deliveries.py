"""Replayed deliveries equal a replay with Python's csv module and counters."""

from __future__ import annotations

import csv

import pyarrow.parquet as pq
import pytest
from dockcast.sources.deliveries import replay_deliveries

SCHEMA = "delivery_id long, path string, modified_at timestamp_ntz, lines array<string>"


def test_no_deliveries(spark):
    table, report = replay_deliveries(spark.createDataFrame([], SCHEMA))
    assert table.count() == report.count() == 0
