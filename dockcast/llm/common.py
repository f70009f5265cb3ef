"""Helpers shared by the text operators.

A *word* is a maximal run of characters other than the six ASCII white-space
characters; that is exactly what ``bytes.split()`` returns, so it is the one
word rule of this package. Null text counts as empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockcast.session import fresh_dir


BATCH_BYTES = 4 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a table folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after bounding the session's Arrow batches to ``BATCH_BYTES``.

    By default a batch takes 10,000 rows, however long their texts are, on both sides
    of each Python worker. A text above the bound travels alone, whole.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to shared storage and returns the written table.

    Cuts lineage so that lost executors cost a reread, not a recomputation.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Integer rows of the driver as a table that executors read without Python workers."""
    kinds = {"int": pa.int32(), "bigint": pa.int64()}
    columns = [x.split() for x in schema.split(", ")]
    data = zip(*rows) if rows else [[]] * len(columns)
    return spark.createDataFrame(pa.table({name: pa.array(x, kinds[kind]) for (name, kind), x in zip(columns, data)}))


def text_chunks(batch: pa.RecordBatch, column: str, max_bytes: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch with the UTF-8 texts of ``column``, about ``max_bytes`` of text each.

    A single longer text is its own slice, whole. Null texts come as ``b""``.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    start = used = 0
    for i in range(len(texts)):
        n = len(texts[i].as_buffer())
        if used and used + n > max_bytes:
            yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
            start, used = i, 0
        used += n
    if start < len(texts):
        yield batch.slice(start), texts.slice(start).to_pylist()


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    schema: str,
    rows: Callable[[list[bytes]], Sequence[pa.Array]],
) -> DataFrame:
    """Adds the columns that ``rows`` computes from a list of texts to the ``keep`` columns.

    ``docs`` must have a ``text`` column; ``schema`` names all output columns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                kept = [part.column(k) for k in keep]
                yield pa.RecordBatch.from_arrays([*kept, *rows(texts)], names=names)

    names = [*keep, *StructType.fromDDL(schema).names]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema.fields)
    return in_small_batches(docs).select(*keep, "text").mapInArrow(run, f"{kinds}, {schema}" if kinds else schema)


def unsigned_crc32(data: Column) -> Column:
    """CRC-32 of a string's UTF-8 bytes or of binary data; null counts as empty."""
    return F.crc32(F.coalesce(data.cast("binary"), F.lit(b"")))


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Indices where a new value begins in a sorted array."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
