"""Token ids as files of length-delimited binary records, with an offset index.

A record is the payload's length (64 bits), the masked CRC-32C of that length, the
payload, and its masked CRC-32C, all little-endian: the layout that common readers of
training data take. The payload is one document's ids, 16 bits each if the vocabulary
allows it, else 32. The index is a Parquet table with one row per record, so that a
reader can draw records in any order without scanning the files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.llm.checksums import crc32c, masked
from dockcast.llm.common import BATCH_BYTES, documents, in_small_batches, text_chunks
from dockcast.llm.tokens import byte_level_encoder, vocabulary
from dockcast.session import fresh_dir

END_OF_DOCUMENT = 0
FRAME = 16  # bytes of a record beside its payload
FILE_BYTES = 32 << 20  # text that goes to one file, about


def framed(payloads: list[bytes]) -> list[bytes]:
    """Each payload as a whole record."""
    sizes = np.array([len(x) for x in payloads], "<u8")
    heads = [x.tobytes() for x in sizes]
    marks = masked(crc32c(heads)).astype("<u4"), masked(crc32c(payloads)).astype("<u4")
    return [b"".join((head, a.tobytes(), x, b.tobytes())) for head, a, x, b in zip(heads, marks[0], payloads, marks[1])]


def unframed(data: bytes, sizes: list[int], file: str) -> list[bytes]:
    """Payloads of adjacent records of the given payload sizes, all checksums verified."""
    ends = np.cumsum(np.array(sizes) + FRAME).tolist()
    records = [data[end - size - FRAME : end] for end, size in zip(ends, sizes)]
    payloads = [r[12:-4] for r in records]
    if framed(payloads) != records:
        raise ValueError(f"damaged record in {file}")
    return payloads


def write_records(docs: DataFrame, folder: str, path: str, end: int = END_OF_DOCUMENT, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes each document's ids, closed by ``end``, as one record; returns the index.

    ``path`` is a byte-level vocabulary file. Files are ordered by doc_id, nulls first,
    and so are the records in them. A null or empty text is the closing id alone;
    rows that repeat a document get a record each. Only files that the index names
    count: a task that is run again leaves its first file behind, unnamed.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(1 + total // file_bytes, "doc_id", F.crc32("text")).sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = FileSystem.from_uri(folder)
        file = f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.records"
        encode = byte_level_encoder(path)
        last = np.array([end], "<u4").tobytes()
        store.create_dir(at, recursive=True)
        with store.open_output_stream(f"{at}/{file}") as out:
            offset = before = 0
            for batch in batches:
                for part, texts in text_chunks(batch, "text"):
                    ids = [np.frombuffer(x + last, "<u4") for x in encode([t.decode("utf-8", "replace") for t in texts])]
                    kind = "<u2" if encode.size <= 1 << 16 else "<u4"
                    records = framed([x.astype(kind).tobytes() for x in ids])
                    out.write(b"".join(records))
                    n_tokens, sizes = np.array([len(x) for x in ids]), np.array([len(x) for x in records])
                    offsets, starts = offset + np.cumsum(sizes) - sizes, before + np.cumsum(n_tokens) - n_tokens
                    offset, before = offset + int(sizes.sum()), before + int(n_tokens.sum())
                    columns = [part.column("doc_id"), pa.array([file] * len(ids)), pa.array(offsets), pa.array(sizes - FRAME), pa.array(n_tokens), pa.array(starts)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "file", "offset", "size", "n_tokens", "start_in_file"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, file string, offset bigint, size bigint, n_tokens bigint, start_in_file bigint"
    in_small_batches(ordered).mapInArrow(write, schema).write.parquet(os.path.join(folder, "index"))
    return record_index(docs.sparkSession, folder)


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a folder of records, with ``start``: how many ids all earlier records hold."""
    index = spark.read.parquet(os.path.join(folder, "index"))
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_ids"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    first = files.select("file", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_first"))
    return index.join(first, "file").withColumn("start", F.col("_first") + F.col("start_in_file")).drop("_first", "start_in_file")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Adds ``ids`` (little-endian, 32 bits each) to the rows of an index, or of a part or sample of one.

    Records are read in file order, adjacent ones together; a wrong checksum ends the job.
    """
    n_files = index.select("file").distinct().count()
    dealt = index.repartitionByRange(max(1, n_files), "file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = FileSystem.from_uri(folder)
        name = source = None
        for batch in batches:
            files, offsets, sizes, counts = (batch.column(c).to_pylist() for c in ("file", "offset", "size", "n_tokens"))
            i = 0
            while i < len(files):
                j, end = i + 1, offsets[i] + sizes[i] + FRAME
                while j < len(files) and (files[j], offsets[j]) == (files[i], end) and end - offsets[i] < BATCH_BYTES:
                    end += sizes[j] + FRAME
                    j += 1
                if files[i] != name:
                    name, source = files[i], store.open_input_file(f"{at}/{files[i]}")
                payloads = unframed(source.read_at(end - offsets[i], offsets[i]), sizes[i:j], name)
                ids = [np.frombuffer(x, f"<u{len(x) // n}").astype("<u4").tobytes() for x, n in zip(payloads, counts[i:j])]
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], names=[*part.schema.names, "ids"])
                i = j

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema.fields)
    return in_small_batches(dealt).mapInArrow(read, f"{kinds}, ids binary")


def recorded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids start, how many there are and their checksum, as read back from the written records."""
    folder = fresh_dir(spark, "records")
    found = read_records(write_records(documents(spark, root), folder, vocabulary("byte_bpe_50k.json")), folder)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
