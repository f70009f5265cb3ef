"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import documents, group_starts, map_texts, materialize
from dockcast.llm.components import connected_components

HALF_BITS = 32
EXACT = HALF_BITS  # the variant of a half that leaves out no bit
SMALL_GROUP = 16
#: Row i: the eight bits of byte value i, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats counted; 0 for a text without words.

    A-Z are lowered. A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle_words, len(words))
    starts = np.r_[0, ends[:-1]][: len(words) - width + 1].tolist()
    stops = (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, print): the fingerprint of each whole text as a signed bigint."""

    def rows(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))]

    return map_texts(docs, ["doc_id"], "print bigint", rows)


def _variants(prints: DataFrame) -> DataFrame:
    """(variant, print): both halves of each fingerprint, whole and with each one bit masked."""
    v = F.explode(F.sequence(F.lit(0), F.lit(2 * EXACT + 1)))
    rows = prints.select("print", v.alias("v"))
    half = "(case when v > 32 then shiftrightunsigned(print, 32) else print & 4294967295L end)"
    # Masking bit 32, which no half has, leaves the half whole.
    masked = f"{half} & ~shiftleft(1L, cast(v % 33 as int))"
    return rows.select(F.expr(f"shiftleft(cast(v as bigint), 32) | ({masked})").alias("variant"), "print")


def _linked(variant: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether prints a and b link; a masked bit must be one in which they differ,
    since pairs with equal halves meet in the whole half's group."""
    v = (variant >> np.uint64(32)).astype(np.uint64)
    bit = v % np.uint64(EXACT + 1)
    differing = a ^ b
    at = np.minimum(bit + np.where(v > EXACT, np.uint64(32), np.uint64(0)), np.uint64(63))
    return (np.bitwise_count(differing) <= max_bits) & ((bit == EXACT) | ((differing >> at) & np.uint64(1) == 1))


def _group_links(variants: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within each variant's group.

    Small groups give every link. A larger group is searched breadth first and
    gives one link per print reached, so links never outgrow the rows.
    """
    left, right = [], []
    starts = group_starts(variants)
    sizes = np.diff(np.r_[starts, len(variants)])
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, min(SMALL_GROUP, len(variants))):
        i = np.flatnonzero((variants[step:] == variants[:-step]) & small[step:])
        if not len(i):
            break
        i = i[_linked(variants[i], prints[i], prints[i + step], max_bits)]
        left.append(prints[i])
        right.append(prints[i + step])
    for s, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        rest, queue = prints[s : s + n], []
        while len(rest) or queue:
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            x = queue.pop()
            near = _linked(variants[s : s + 1], np.uint64(x), rest, max_bits)
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), x, np.uint64))
                right.append(found)
                queue.extend(found)
                rest = rest[~near]
            if not len(rest):
                break
    none = [np.empty(0, np.uint64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def near_print_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b): links between distinct fingerprints at most ``max_bits`` (up to 2 or 3) apart.

    Cut into two halves, two such fingerprints agree in one half up to one bit, so
    they share that half with some one bit left out. The links connect exactly what
    all pairs within the distance connect; redundant ones may be left out.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one free bit find distances up to 3")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.empty(0, np.uint64), np.empty(0, np.uint64))

        def out(v, p):
            a, b = _group_links(v, p, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            v, p = (np.concatenate([r, c.to_numpy().view(np.uint64)]) for r, c in zip(rest, batch.columns))
            if not len(v):
                continue
            last = np.searchsorted(v, v[-1])  # this group may go on in the next batch
            yield out(v[:last], p[:last])
            rest = v[last:], p[last:]
        yield out(*rest)

    variants = _variants(prints)
    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, print (signed) and component_id.

    ``component_id`` is the smallest doc_id reachable over links between fingerprints
    at most ``max_bits`` apart. Texts without words share fingerprint 0. A null doc_id
    gets its group's id but never names a group (null if nothing else does); rows
    that repeat a doc_id belong to every group that one of them reaches by itself.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash")
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_print_links(classes.select("print"), max_bits))
    joined = classes.join(groups, F.col("print") == F.col("id"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    named = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = materialize(joined.join(named, "root").select("print", "component_id"), "simhash")
    return prints.join(of_print, "print").select("doc_id", "print", "component_id")


def representatives(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates of a document with a smaller doc_id.

    Rows without doc_id stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = materialize(groups.where("component_id < doc_id").select(F.col("doc_id").alias("_of")).distinct(), "simhash")
    return docs.join(dropped, F.col("doc_id") == F.col("_of"), "left_anti")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents, with fingerprints as 16 hex digits."""
    found = near_duplicates(documents(spark, root), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
