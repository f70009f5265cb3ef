"""Targets equal a plain restatement, and each source's words come near them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from dockcast.llm import mixing
from tests.llm import rows


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    left, target = 1.5 * sum(sizes.values()), {}
    while len(target) < len(order):
        free = [s for s in order if s not in target]
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > 2 * sizes[s]]
        target |= {s: 2.0 * sizes[s] if full else weight[s] * unit for s in full or free}
        left -= sum(2 * sizes[s] for s in full)
    return target


def test_words_meet_targets(spark):
    texts = [rows.prose(i, 20 + i % 37) for i in range(600)] + [None, "", "word"]
    docs = rows.documents(spark, texts, sources=["b"] * 5 + ["é", "a", None, "Z", ""])
    sizes, taken = defaultdict(int), Counter()
    for r in docs.collect():
        sizes[r["source"]] += len((r["text"] or "").split())
    want = plain_targets(sizes)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.collect())
    assert max(copies.values()) <= 2
    assert copies == Counter(r["doc_id"] for r in mixing.mix(docs.repartition(7)).collect())
    for r in docs.collect():
        taken[r["source"]] += copies[r["doc_id"]] * len((r["text"] or "").split())
    for source, target in want.items():
        assert abs(taken[source] - target) <= 57, source  # the longest document
    plan = {r["of"]: r["target"] for r in mixing.plan_mix(mixing.word_sizes(docs)).collect()}
    assert plan == pytest.approx(want)


def test_odd_rows(odd, no_documents):
    assert mixing.mix(odd).columns == odd.columns and mixing.mix(odd).count() > 0
    assert mixing.mix(no_documents).count() == 0
