"""Packing tokenized documents into sequences of fixed length."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from dockcast.llm.common import documents, in_small_batches, text_chunks
from dockcast.llm.tokens import byte_level_encoder, vocabulary

END_OF_DOCUMENT = 0
BLOCK_TOKENS = 1 << 22  # tokens packed at once, about; 16 MB of ids
BATCH_PIECES = 1024  # pieces that leave a task at once


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in one sequence) and how many sequences follow each.

    Lengths are placed longest first, each into the emptiest open sequences; all
    sequences of one pattern are filled at once, so the work depends on the number
    of different lengths, not of documents.
    """
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max(room, default=0)
            if space < length:
                room[size - length].append(((length,), left))
                break
            pattern, n = room[space].pop()
            used = min(n, left)
            if used < n:
                room[space].append((pattern, n - used))
            if not room[space]:
                del room[space]
            room[space - length].append(((*pattern, length), used))
            left -= used
    return [x for packs in room.values() for x in packs]


def places(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The sequence and offset of each piece, and the number of sequences.

    Patterns are made from the histogram of lengths alone; the pieces of a length then
    fill its slots by rank.
    """
    by_length = np.argsort(lengths, kind="stable")
    used = dict(zip(*(x.tolist() for x in np.unique(lengths[by_length], return_index=True))))
    sequence, offset, sequences = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for pattern, n in pack_lengths(Counter(lengths.tolist()), size):
        at = 0
        for length in pattern:
            pieces = by_length[used[length] : used[length] + n]
            sequence[pieces], offset[pieces] = sequences + np.arange(n), at
            used[length] += n
            at += length
        sequences += n
    return sequence, offset, sequences


def small_batches(pieces: list[tuple], sequence: np.ndarray, offset: np.ndarray, fields: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Packed pieces, few at once: Spark and its Python worker hold each batch several times."""
    for i in range(0, len(pieces), BATCH_PIECES):
        part = slice(i, i + BATCH_PIECES)
        *columns, values = zip(*pieces[part])
        columns += [sequence[part], offset[part], values]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)


def pack(
    docs: DataFrame,
    path: str,
    size: int = 1024,
    payload: str = "ids binary",
    value: Callable[[bytes], object] = bytes,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and the payload.

    A document's ids are closed by id 0 and cut every ``size``. The payload is the
    piece's ids (little-endian 32-bit) or what ``value`` makes of them. Each task packs
    blocks of about ``block_tokens`` by themselves, so nothing is shuffled and at
    most one sequence a block stays short; a sequence's number holds its task's.
    An empty or null text is one closing token; rows that repeat a document are packed each.
    """
    name, sql = payload.split()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", name]
    last = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Pieces of whole documents: doc_id, start, length, doc_tokens, payload."""
        encode, block, tokens = byte_level_encoder(path), [], 0
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                packed = encode([t.decode("utf-8", "replace") for t in texts])
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), packed):
                    ids += last
                    n = len(ids) // 4
                    block += [(doc_id, s, min(size, n - s), n, value(ids[4 * s : 4 * (s + size)])) for s in range(0, n, size)]
                    tokens += n
                if tokens >= block_tokens:
                    yield block
                    block.clear()
                    tokens = 0
        if block:
            yield block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        fields = pa.schema(zip(names, [id_kind, *[pa.int64()] * 5, pa.binary() if sql == "binary" else pa.int64()]))
        for block in blocks(batches):
            sequence, offset, n = places(np.array([piece[2] for piece in block]), size)
            yield from small_batches(block, first + sequence, offset, fields)
            first += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    id_kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    schema = f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, {payload}"
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, schema)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return vocabulary("byte_bpe_50k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    return pack(documents(spark, root), default_vocabulary(), payload="ids_crc32 bigint", value=zlib.crc32)
