"""Fingerprints and groups equal a brute-force version over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from dockcast.llm import simhash
from tests.llm import rows


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], max_bits: int) -> list[int]:
    """The first position reachable over links, for each position."""
    root = list(range(len(prints)))
    while True:
        new = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= max_bits) for p in prints]
        if new == root:
            return root
        root = new


def test_documents_match_brute_force(spark, odd):
    base = rows.prose(50, 400).split(" ")
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 300, 20)]
    docs = rows.documents(spark, [*rows.ODD_TEXTS, *near, " ".join(base), *near[:3]])
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()]
    prints = [plain_print(t) for t in texts]
    found = simhash.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r["print"] % 2**64 for r in found] == prints
    assert [r["component_id"] - 1 for r in found] == plain_groups(prints, 2)
    assert simhash.near_duplicates(odd).count() == odd.count()


def test_links_connect_what_all_pairs_connect(spark):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(400):  # chains, and many prints that share one half
        p = draw.choice(prints)
        prints.append(p ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(40)))
    hub = draw.getrandbits(32) << 32
    prints = sorted({*prints, *(hub | draw.getrandbits(10) for _ in range(150)), 0, 2**64 - 1})
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "print bigint")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.near_print_links(table, 2).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    want = plain_groups(prints, 2)
    groups = {}
    for p, w in zip(prints, want):
        groups.setdefault(w, set()).add(top(p))
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len({top(p) for p in prints})


def test_one_document_of_each_group_stays(spark, odd, no_documents):
    text = rows.prose(8, 100)
    docs = rows.documents(spark, [text, rows.prose(9, 100), text, text])
    kept = simhash.representatives(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
    assert simhash.representatives(no_documents).count() == 0
    assert simhash.representatives(odd).where("doc_id is null").count() == 1
