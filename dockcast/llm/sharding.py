"""Even shards by way of fixed virtual slots and a versioned slot-to-shard map."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.llm.common import documents, materialize, small_table, unsigned_crc32
from dockcast.session import fresh_dir, list_names

SLOTS = 8192
ROW_BYTES = 16  # counted for each document beside its text
#: A group of equal texts above this part of a mean shard is spread over many slots.
HEAVY_PART = 1 / 16


def slotted(docs: DataFrame, n_shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, slot): each document's virtual slot.

    The slot comes from a hash of the text, so equal texts stay together, unless they
    are so heavy that no even sharding could hold them; those are dealt by doc_id too.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
            unsigned_crc32(F.col("text")).alias("text_crc32"),
            F.xxhash64(text).alias("same"),
        ),
        "sharding",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    limit = total / n_shards * HEAVY_PART
    # Fewer than n_shards / HEAVY_PART groups can be that heavy.
    heavy = rows.groupBy(F.col("same").alias("of")).agg(F.sum("size").alias("s")).where(F.col("s") > limit).select("of")
    spread = F.when(F.col("of").isNotNull(), F.xxhash64("same", "doc_id")).otherwise(F.col("same"))
    joined = rows.join(F.broadcast(heavy), F.col("same") == F.col("of"), "left")
    return materialize(joined.select("doc_id", "size", "text_crc32", F.pmod(spread, F.lit(SLOTS)).cast("int").alias("slot")), "sharding")


def rebalance(slot_bytes: dict[int, int], n_shards: int, before: dict[int, int] | None = None) -> dict[int, int]:
    """A slot-to-shard map with near equal bytes, moving few slots of the map ``before``.

    Slots without a shard go, largest first, to the emptiest one. Then slots move from
    the fullest to the emptiest shard as long as that narrows the gap.
    """
    shard_of = {s: k for s, k in (before or {}).items() if k < n_shards}
    load, held = [0] * n_shards, [set() for _ in range(n_shards)]
    for slot, shard in shard_of.items():
        load[shard] += slot_bytes.get(slot, 0)
        held[shard].add(slot)
    heap = [(load[k], k) for k in range(n_shards)]
    heapq.heapify(heap)
    for slot in sorted(set(range(SLOTS)) - shard_of.keys(), key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, shard = heap[0]
        heapq.heapreplace(heap, (size + slot_bytes.get(slot, 0), shard))
        load[shard] += slot_bytes.get(slot, 0)
        held[shard].add(slot)
    while True:
        full, empty = max(range(n_shards), key=load.__getitem__), min(range(n_shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        fitting = [s for s in held[full] if 0 < slot_bytes.get(s, 0) < gap]
        if not fitting:
            return {slot: shard for shard, slots in enumerate(held) for slot in slots}
        moved = min(fitting, key=lambda s: (abs(2 * slot_bytes[s] - gap), s))
        held[full].remove(moved)
        held[empty].add(moved)
        load[full] -= slot_bytes[moved]
        load[empty] += slot_bytes[moved]


def save_map(spark: SparkSession, path: str, shard_of: dict[int, int]) -> int:
    """Writes the next version of a slot map below ``path`` and returns its number."""
    version = max(_versions(spark, path), default=0) + 1
    rows = small_table(spark, sorted(shard_of.items()), "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")
    return version


def load_map(spark: SparkSession, path: str) -> dict[int, int]:
    """The newest complete version of the slot map below ``path``; empty if there is none."""
    versions = _versions(spark, path)
    if not versions:
        return {}
    return {r["slot"]: r["shard"] for r in spark.read.parquet(f"{path}/version={max(versions)}").collect()}


def _versions(spark: SparkSession, path: str) -> list[int]:
    found = [int(x.partition("=")[2]) for x in list_names(spark, path) if x.startswith("version=")]
    return [v for v in found if "_SUCCESS" in list_names(spark, f"{path}/version={v}")]


def assign(docs: DataFrame, n_shards: int, map_path: str) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes plus 16), text_crc32, shard and place.

    ``place`` numbers a shard's documents from 0 without gaps. The slot map below
    ``map_path`` is read, edited where shards are uneven, and stored as a new version.
    Only the slots' sums, at most 8,192 rows, reach the driver. Null text is empty.
    """
    spark = docs.sparkSession
    rows = slotted(docs, n_shards)
    sums = {r["slot"]: r for r in rows.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    shard_of = rebalance({s: r["bytes"] for s, r in sums.items()}, n_shards, load_map(spark, map_path))
    save_map(spark, map_path, shard_of)
    filled, first = [0] * n_shards, []
    for slot, r in sorted(sums.items()):
        shard = shard_of[slot]
        first.append((slot, shard, filled[shard]))
        filled[shard] += r["n"]
    table = small_table(spark, first, "of int, shard int, first bigint")
    row = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32"))
    return (
        rows.withColumn("row", row)
        .join(F.broadcast(table), F.col("slot") == F.col("of"))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("row") - 1).alias("place"))
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    found = assign(documents(spark, root), 40, fresh_dir(spark, "slot-map"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
