"""Exact removal of byte strings that an earlier document already holds.

Two equal strings of ``length`` bytes have the same anchor: their ANCHOR bytes with the
smallest hash, at the same place. So documents are compared only around anchors that
several of them hold. There, the sorted neighbourhoods that the documents' shards
deliver are merged by refining their interleave one symbol at a time, outwards from the
anchor; where an interval splits, the common string ends. Suffixes are never sorted anew.

Tables travel between the steps as compressed Arrow messages in a few large rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import documents, group_starts, in_small_batches, text_chunks

ANCHOR = 24
GROUP_BYTES = 8 << 20  # text per group of documents, and per group of anchors
PLACE_BITS = 32


def pack_rows(table: pa.Table) -> bytes:
    """A table as one compressed message."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_rows(messages: pa.ChunkedArray) -> pa.Table | None:
    """The tables of several messages, one below the other."""
    tables = [pa.ipc.open_stream(m.as_buffer()).read_all() for m in messages]
    return pa.concat_tables(tables) if tables else None


def dealt(to: np.ndarray, columns: dict[str, np.ndarray], step: int = 0) -> Iterator[pa.RecordBatch]:
    """(part, step, data) messages with the rows of each part."""
    order = np.argsort(to, kind="stable")
    to, starts = to[order], group_starts(to[order])
    for a, b in zip(starts, np.r_[starts[1:], len(to)]):
        rows = pa.table({k: v[order[a:b]] for k, v in columns.items()})
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(to[a])], pa.int32()), pa.array([step], pa.int32()), pa.array([pack_rows(rows)], pa.binary())], ["part", "step", "data"]
        )


MESSAGE = "part int, step int, data binary"


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each ``length`` bytes, put together from powers of two."""
    part, n, done, out = data.astype(np.uint64) + np.uint64(1), 1, 0, None
    while True:
        if length & n:
            if out is None:
                out = part
            else:
                m = min(len(out), len(part) - done)
                out = out[:m] * np.uint64(0x9E3779B97F4A7C15) + part[done : done + m]
            done += n
        if done == length:
            break
        part = (part[:-n] * np.uint64(0xD6E8FEB86659FD93) + part[n:]) * np.uint64(0xBF58476D1CE4E5B9)
        part ^= part >> np.uint64(31)
        n *= 2
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(32))


def anchors(data: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, place, first, last): each anchor and the windows of ``length`` bytes it stands for.

    ``doc`` numbers each byte's document; windows over two documents are left out.
    """
    if len(data) < length:
        return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    hashes, span = window_hashes(data, ANCHOR), length - ANCHOR + 1
    low = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    n = 1
    while 2 * n <= span:
        low = np.minimum(low[:-n], low[n:])
        n *= 2
    low = np.minimum(low[: len(low) - (span - n)], low[span - n :])
    place = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    whole = doc[: len(place)] == doc[length - 1 :]
    change = np.r_[True, (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])]
    start = np.flatnonzero(change)
    end = np.r_[start[1:], len(place)] - 1
    start, end = start[whole[start]], end[whole[start]]
    return hashes[place[start]], place[start], start, end


def joined_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, each byte's text number, each text's first byte)."""
    sizes = np.array([len(t) for t in texts], np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(len(texts)), sizes), np.r_[0, np.cumsum(sizes)]


def split_class(classes: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """One refinement: rows of a class part where their next symbol differs."""
    keys = classes.astype(np.uint64) << np.uint64(9) | symbol.astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order[1:]] != keys[order[:-1]]]
    out = np.empty(len(keys), np.int32)
    out[order] = np.cumsum(new) - 1
    return out


def first_holders(key: np.ndarray, around: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row and each window over its anchor, the smallest document that holds that window.

    ``around`` has one row of symbols per anchor occurrence: the bytes on its left
    (nearest first), then those on its right. Symbol 256 and up stand for a document's end.
    """
    reach = around.shape[1] // 2
    base = np.unique(key, return_inverse=True)[1]
    left, right = [base], [base]
    for k in range(reach):
        left.append(split_class(left[-1], around[:, k]))
        right.append(split_class(right[-1], around[:, reach + k]))
    out = np.empty((len(key), reach + 1), np.int64)
    for o in range(reach + 1):  # o bytes right of the anchor, the rest left of it
        both = left[reach - o].astype(np.int64) * len(key) + right[o]
        order = np.argsort(both, kind="stable")
        starts = group_starts(both[order])
        least = np.minimum.reduceat(doc[order], starts)
        out[order, o] = np.repeat(least, np.diff(np.r_[starts, len(key)]))
    return out


def _by_part(frame: DataFrame, run: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str = MESSAGE) -> DataFrame:
    def whole(group: pa.Table) -> pa.Table:
        found = list(run(group))
        return pa.Table.from_batches(found) if found else empty

    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    empty = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in schema.split(", ")]).empty_table()
    return frame.groupBy("part").applyInArrow(whole, schema)


def repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans removed (first byte and end) and remaining bytes.

    Spans cover every byte of a ``length``-byte string that also starts in a document
    with a smaller doc_id, judged on the texts as given. Null text is empty; a null
    doc_id neither gives nor loses strings; rows with equal doc_id don't affect each other.
    """
    if length < ANCHOR:
        raise ValueError(f"strings must have at least {ANCHOR} bytes")
    spark = docs.sparkSession
    slim = in_small_batches(docs).select("doc_id", "text")
    total = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // GROUP_BYTES)
    reach = length - ANCHOR

    def home(ids: np.ndarray) -> np.ndarray:
        mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)

    def send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in text_chunks(batch, "text", 32 << 20):
                ids = part.column("doc_id")
                to = home(ids.fill_null(0).to_numpy())
                order = np.argsort(to, kind="stable")
                starts = group_starts(to[order])
                for a, b in zip(starts, np.r_[starts[1:], len(to)]):
                    rows = pa.Table.from_batches([part.take(pa.array(order[a:b]))])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(to[order[a]])], pa.int32()), pa.array([0], pa.int32()), pa.array([pack_rows(rows)], pa.binary())], ["part", "step", "data"]
                    )

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each anchor once per batch, to its own part; those shared within the batch also
        straight on to the documents that hold them (step 1)."""
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                data, doc, _ = joined_texts(texts)
                key, place, _, _ = anchors(data, doc, length)
                owner = part.column("doc_id").to_numpy()[doc[place]]
                order = np.lexsort((owner, key))
                key, owner = key[order], owner[order]
                starts = group_starts(key)
                sizes = np.diff(np.r_[starts, len(key)])
                if not len(key):
                    continue
                many = np.repeat(owner[starts] != owner[starts + sizes - 1], sizes)
                lead = np.zeros(len(key), bool)
                lead[starts] = True
                yield from dealt(home(key[lead]), {"key": key[lead], "doc": owner[lead]})
                if many.any():
                    yield from dealt(home(owner[many]), {"key": key[many]}, 1)

    def share_anchors(group: pa.Table) -> Iterator[pa.RecordBatch]:
        """Tells the documents of each anchor that others hold it too."""
        steps = group.column("step").to_numpy()
        known = group.filter(pa.array(steps == 1))
        yield from known.to_batches()
        rows = unpack_rows(group.filter(pa.array(steps == 0)).column("data"))
        if rows is None:
            return
        key, owner = rows.column("key").to_numpy(), rows.column("doc").to_numpy()
        order = np.argsort(key, kind="stable")
        key, owner = key[order], owner[order]
        starts = group_starts(key)
        many = np.repeat(np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts), np.diff(np.r_[starts, len(key)]))
        yield from dealt(home(owner[many]), {"key": key[many]}, 1)

    def send_neighbourhoods(texts: pa.Table, shared: pa.Table) -> pa.Table:
        """The bytes around shared anchors, sorted by anchor, once per distinct neighbourhood."""
        out = []
        rows, keys = unpack_rows(texts.column("data")), unpack_rows(shared.column("data"))
        if rows is not None and keys is not None:
            wanted = np.unique(keys.column("key").to_numpy())
            for part, each in (x for b in rows.combine_chunks().to_batches() for x in text_chunks(b, "text")):
                data, doc, first = joined_texts(each)
                key, place, start, end = anchors(data, doc, length)
                ids = part.column("doc_id")
                use = np.isin(key, wanted) & ids.is_valid().to_numpy(zero_copy_only=False)[doc[place]]
                key, place, start, end = key[use], place[use], start[use], end[use]
                if not len(key):
                    continue
                number = doc[place]
                steps = np.r_[-1 - np.arange(reach), ANCHOR + np.arange(reach)]
                at = place[:, None] + steps
                inside = (at >= first[number][:, None]) & (at < first[number + 1][:, None])
                around = np.where(inside, data[np.clip(at, 0, len(data) - 1)], 0).astype(np.uint8)
                uid = np.array([row_id(i, t) for i, t in zip(ids.to_pylist(), each)], np.uint64)
                room = np.minimum(np.stack([place - first[number], first[number + 1] - place - ANCHOR], 1), reach).astype(np.uint8)
                order = np.argsort(key, kind="stable")
                columns = {
                    "key": key, "doc": ids.fill_null(0).to_numpy()[number], "uid": uid[number], "place": place - first[number],
                    "left": room[:, 0], "right": room[:, 1], "from": (start - place + reach).astype(np.uint8), "to": (end - place + reach).astype(np.uint8),
                }
                columns = {k: v[order] for k, v in columns.items()}
                columns["around"] = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * reach), len(key), [None, pa.py_buffer(np.ascontiguousarray(around[order]))]).to_numpy(zero_copy_only=False) if reach else np.full(len(key), b"", object)
                out += dealt(home(columns["key"]), columns)
        return pa.Table.from_batches(out) if out else nothing

    def merge(group: pa.Table) -> Iterator[pa.RecordBatch]:
        """Spans to remove, sent to their documents."""
        rows = unpack_rows(group.column("data"))
        n = rows.num_rows
        around = np.frombuffer(b"".join(rows.column("around").to_pylist()), np.uint8).reshape(n, 2 * reach).astype(np.uint16)
        col = {k: rows.column(k).to_numpy() for k in ("key", "doc", "uid", "place", "left", "right", "from", "to")}
        step = np.arange(reach)
        around[:, :reach][step >= col["left"][:, None]] = 256
        around[:, reach:][step >= col["right"][:, None]] = 256
        held = first_holders(col["key"], around, col["doc"])
        window = np.arange(reach + 1)
        gone = (held < col["doc"][:, None]) & (window >= col["from"][:, None]) & (window <= col["to"][:, None])
        edge = np.diff(np.pad(gone.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        (row, a), (_, b) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        base = col["place"][row] - reach
        yield from dealt(home(col["doc"][row]), {"uid": col["uid"][row], "a": base + a, "b": base + b - 1 + length})

    def remove(texts: pa.Table, spans: pa.Table) -> pa.Table:
        rows, cuts = unpack_rows(texts.column("data")), unpack_rows(spans.column("data"))
        if rows is None:
            return pa.table({k: pa.array([], t) for k, t in result.items()})
        of = {}
        if cuts is not None:
            uid, a, b = (cuts.column(k).to_numpy() for k in ("uid", "a", "b"))
            order = np.lexsort((a, uid))
            uid, a, b = uid[order], a[order], b[order]
            starts = group_starts(uid)
            of = {int(uid[s]): (a[s:e], b[s:e]) for s, e in zip(starts, np.r_[starts[1:], len(uid)])}
        out = []
        for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
            text = (text or "").encode()
            starts, ends = merged(*of.get(row_id(doc_id, text), ((), ())))
            rest = b"".join(text[x:y] for x, y in zip([0, *ends], [*starts, len(text)]))
            out.append((doc_id, len(text), [{"first": x, "end": y} for x, y in zip(starts, ends)], rest))
        return pa.table({k: pa.array(c, t) for (k, t), c in zip(result.items(), zip(*out))})

    span = pa.struct({"first": pa.int64(), "end": pa.int64()})
    result = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "spans": pa.list_(span), "remaining": pa.binary()}
    nothing = pa.table({"part": pa.array([], pa.int32()), "step": pa.array([], pa.int32()), "data": pa.array([], pa.binary())})
    texts = slim.mapInArrow(send_texts, MESSAGE)
    shared = _by_part(slim.where("doc_id is not null").mapInArrow(send_anchors, MESSAGE), share_anchors)
    near = texts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(send_neighbourhoods, MESSAGE)
    spans = _by_part(near, merge)
    sql = "doc_id bigint, n_bytes bigint, spans array<struct<first:bigint,end:bigint>>, remaining binary"
    return texts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(remove, sql)


def row_id(doc_id: int | None, text: bytes) -> int:
    """Tells rows apart that share a doc_id but not their text."""
    return xxhash.xxh3_64_intdigest(text, (doc_id or 0) % 2**64)


def merged(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Overlapping or touching spans, sorted by start, as maximal ones."""
    starts, ends = [], []
    for x, y in zip(a, b):
        if ends and x <= ends[-1]:
            ends[-1] = max(ends[-1], int(y))
        else:
            starts.append(int(x))
            ends.append(int(y))
    return starts, ends


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier ones, as sizes and a digest."""
    found = repeated_strings(documents(spark, root), 50)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("remaining")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )
