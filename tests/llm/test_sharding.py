"""Shards are even, number their documents without gaps, and change little when they grow."""

from __future__ import annotations

import zlib
from collections import defaultdict

from dockcast.llm import sharding
from dockcast.session import fresh_dir
from tests.llm import rows


def test_shards_are_even_and_gapless(spark):
    texts = [rows.prose(i, 30 + i % 50) for i in range(1500)] + ["copy " * 30] * 700 + [None, ""]
    docs = rows.documents(spark, texts)
    found = sharding.assign(docs, 8, fresh_dir(spark, "slot-map")).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(1, len(texts) + 1))
    places, load, shards = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in found:
        text = texts[r["doc_id"] - 1] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        places[r["shard"]].append(r["place"])
        load[r["shard"]] += r["size"]
        shards[text].add(r["shard"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert len(load) == 8 and max(load.values()) <= 1.02 * min(load.values())
    assert all(len(s) == 1 for t, s in shards.items() if not t.startswith("copy"))


def test_growing_moves_few_slots():
    sizes = {s: 1000 + s % 97 for s in range(sharding.SLOTS)}
    before = sharding.rebalance(sizes, 10)
    after = sharding.rebalance(sizes, 11, before)
    moved = [s for s in sizes if before[s] != after[s]]
    assert sum(after[s] != 10 for s in moved) <= 10  # the last few even out the rest
    assert len(moved) <= 1.05 * sharding.SLOTS / 11


def test_versions_and_odd_rows(spark, odd, no_documents):
    path = fresh_dir(spark, "slot-map")
    assert sharding.load_map(spark, path) == {}
    first = sharding.assign(odd, 4, path)
    assert first.count() == odd.count()
    assert len(sharding.load_map(spark, path)) == sharding.SLOTS
    assert sharding.save_map(spark, path, {0: 1}) == 2 and sharding.load_map(spark, path) == {0: 1}
    assert sharding.assign(no_documents, 4, fresh_dir(spark, "slot-map")).count() == 0
