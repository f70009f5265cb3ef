"""Packed sequences give back every document's ids, as the full tokenizer makes them."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dockcast.llm import packing
from tests.llm import rows


def test_round_trip(spark, vocabularies):
    texts = [*rows.ODD_TEXTS, *(rows.prose(i, 5 + 13 * i % 900) for i in range(200)), rows.prose(4, 30), rows.prose(4, 30), " " * 1_000_000, "\n" * 1_000_000]
    docs = rows.documents(spark, texts)
    full = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    pieces = packing.pack(docs, os.path.join(vocabularies, "byte_bpe_50k.json")).collect()
    of, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"]
        of[r["doc_id"]].append((r["start"], r["doc_tokens"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in enumerate(texts, 1):
        want = [*full.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted(of[doc_id], key=lambda x: x[0])
        assert np.concatenate([p[2] for p in parts]).tolist() == want
        assert [p[0] for p in parts] == list(np.cumsum([0, *(len(p[2]) for p in parts)])[:-1])
        assert {p[1] for p in parts} == {len(want)}
    for members in sequences.values():
        ends = 0
        for offset, length in sorted(members):
            assert offset == ends
            ends += length
        assert ends <= 1024
    total = sum(r["length"] for r in pieces)
    assert len(sequences) <= 1.05 * total / 1024 + 1


def test_patterns_use_every_length():
    counts = {1024: 3, 700: 5, 300: 9, 24: 40, 1: 7}
    patterns = packing.pack_lengths(counts, 1024)
    assert all(sum(p) <= 1024 for p, _ in patterns)
    for length, n in counts.items():
        assert sum(p.count(length) * k for p, k in patterns) == n


def test_odd_rows(odd, no_documents, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    assert packing.pack(odd, path).where("start = 0").count() == odd.count()
    assert packing.pack(no_documents, path).count() == 0


def test_blocks_and_tasks_number_their_own_sequences(spark, vocabularies):
    """With many blocks a task, every sequence still holds gapless pieces of one block."""
    docs = rows.documents(spark, [rows.prose(i, 40 + i) for i in range(300)]).repartition(4)
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    pieces = packing.pack(docs, path, payload="ids_crc32 bigint", value=len, block_tokens=5_000).collect()
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for members in sequences.values():
        members.sort()
        assert [o for o, _ in members] == list(np.cumsum([0, *(n for _, n in members)]))[:-1]
        assert sum(n for _, n in members) <= 1024
    assert {r["doc_id"] for r in pieces} == set(range(1, 301))


def test_pieces_leave_in_small_batches():
    """A block is packed as one, but its ids never travel as one."""
    pieces = [(i, 0, 1024, 1024, bytes(4096)) for i in range(2500)]
    fields = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])
    batches = list(packing.small_batches(pieces, np.arange(2500), np.zeros(2500, "int64"), fields))
    assert max(b.nbytes for b in batches) < 5 << 20
    assert [x for b in batches for x in b["sequence_id"].to_pylist()] == [x for b in batches for x in b["doc_id"].to_pylist()] == list(range(2500))
