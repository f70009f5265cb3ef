"""Removed bytes equal a brute-force search over all strings of the given length."""

from __future__ import annotations

import random

import pytest

from dockcast.llm import substrings
from tests.llm import rows


def plain_removal(texts: dict[int, bytes], length: int) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        own = [text[i : i + length] for i in range(len(text) - length + 1)]
        gone = bytearray(len(text))
        for i, s in enumerate(own):
            if s in seen:
                gone[i : i + length] = b"\x01" * length
        seen |= set(own)
        edges = [i for i in range(len(text) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(text) else 0)]
        out[doc_id] = list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)
    return out


@pytest.mark.parametrize("length", [24, 50])
def test_removal_matches_brute_force(spark, length):
    draw = random.Random(length)
    pool = [rows.prose(i, 60) for i in range(12)]
    texts = []
    for i in range(120):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            p = draw.choice(pool)
            a = draw.randrange(len(p))
            parts.append(p[a : a + draw.randrange(20, 200)])
            parts.append(rows.prose(1000 + draw.randrange(10**6), draw.randrange(4)))
        texts.append("".join(parts))
    texts += ["", None, "ab" * 200, "ab" * 100, "a" * 300, "a" * length, "a" * (length - 1), "é" * 60, texts[0], texts[0]]
    docs = rows.documents(spark, texts)
    want = plain_removal({i: (t or "").encode() for i, t in enumerate(texts, 1)}, length)
    found = substrings.repeated_strings(docs, length).collect()
    assert len(found) == len(texts)
    for r in found:
        spans, rest = want[r["doc_id"]]
        assert [(s["first"], s["end"]) for s in r["spans"]] == spans, r["doc_id"]
        assert bytes(r["remaining"]) == rest


def test_odd_rows(odd, no_documents):
    found = substrings.repeated_strings(odd)
    assert found.count() == odd.count()
    assert found.where("doc_id is null and size(spans) = 0").count() == 1
    assert substrings.repeated_strings(no_documents).count() == 0
