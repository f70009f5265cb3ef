"""Record files give back every document's ids, in order, from any part of their index."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dockcast.llm import records
from dockcast.llm.checksums import POLYNOMIAL, crc32c
from dockcast.session import fresh_dir
from tests.llm import rows


def plain_crc32c(data: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = state >> 1 ^ (POLYNOMIAL if state & 1 else 0)
    return state ^ 0xFFFFFFFF


def test_checksums():
    draw = random.Random(5)
    data = [b"123456789", b"", b"\0", *(draw.randbytes(n) for n in (1, 3, 4, 251, 252, 253, 256, 1000, 5000))]
    assert crc32c(data).tolist() == [plain_crc32c(x) for x in data]
    assert crc32c([b"123456789"])[0] == 0xE3069283  # the checksum's published test value


@pytest.fixture(scope="module")
def written(spark, vocabularies):
    texts = [*rows.ODD_TEXTS, *(rows.prose(i, 5 + 13 * i % 900) for i in range(60)), "\n" * 1_000_000]
    folder = fresh_dir(spark, "records")
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    return texts, folder, path, records.write_records(rows.documents(spark, texts), folder, path, file_bytes=100_000)


def test_round_trip_in_order(written):
    texts, folder, path, index = written
    full, start = Tokenizer.from_file(path), 0
    got = sorted(records.read_records(index, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == list(range(1, len(texts) + 1))
    assert len({r["file"] for r in got}) > 3 and [r["file"] for r in got] == sorted(r["file"] for r in got)
    for r, text in zip(got, texts):
        want = [*full.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert (r["start"], r["n_tokens"]) == (start, len(want))
        start += len(want)


def test_part_of_the_index(written):
    texts, folder, _, index = written
    got = records.read_records(index.where("doc_id % 7 = 3"), folder).collect()
    assert {r["doc_id"] for r in got} == {i for i in range(1, len(texts) + 1) if i % 7 == 3}


def test_damage_is_found():
    record = records.framed([b"abcd"])[0]
    assert records.unframed(record, [4], "f") == [b"abcd"]
    for i in range(len(record)):
        with pytest.raises(ValueError):
            records.unframed(record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :], [4], "f")


def test_odd_rows(spark, odd, no_documents, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    for docs in (odd, no_documents):
        folder = fresh_dir(spark, "records")
        got = records.read_records(records.write_records(docs, folder, path), folder).collect()
        assert len(got) == docs.count()
        assert sum(r["n_tokens"] for r in got) == max((r["start"] + r["n_tokens"] for r in got), default=0)


def test_query_reads_the_whole_table(spark, data_dir, vocabularies):
    root = f"{data_dir}/sf0.001"
    full, start = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json")), 0
    got = {r["doc_id"]: r for r in records.recorded_documents(spark, root).collect()}
    docs = sorted(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    assert len(got) == len(docs)
    for doc_id, text in docs:
        ids = np.array([*full.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[doc_id].asDict() == {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
        start += len(ids)
