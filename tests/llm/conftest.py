"""Shared tables of odd rows, and the folder of vocabularies."""

from __future__ import annotations

import os

import pytest

from tests.llm import rows


@pytest.fixture(scope="session")
def odd(spark):
    return rows.odd_documents(spark).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], rows.SCHEMA)


@pytest.fixture(scope="session")
def vocabularies() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
