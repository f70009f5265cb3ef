"""Alignments equal a plain comparison of all token spans, and pair counts a plain count."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockcast.llm import alignment
from tests.llm import rows

NOTHING = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "n_best": 0, "count_sum": 0}


@pytest.fixture(scope="module")
def paths(vocabularies):
    return os.path.join(vocabularies, "byte_bpe_50k.json"), os.path.join(vocabularies, "piece_bpe_32k.model")


def spans(ids, tokens):
    """(id, first byte, end) of each token."""
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(tokens[i])))
        at += len(tokens[i])
    return out


def expected(texts, paths):
    """What ``align`` returns for each text, found by comparing token spans one by one."""
    full = Tokenizer.from_file(paths[0])
    full.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tokens = alignment.byte_level_tokens(paths[0]), alignment.piece_tokens(paths[1])
    found = []
    for text in texts:
        a = spans(full.encode(" " + text, add_special_tokens=False).ids, tokens[0]) if text else []
        b = spans(model.encode(text), tokens[1]) if text else []
        if not text or any(b"".join(t[i] for i, *_ in x) != (" " + text).encode() for x, t in ((a, tokens[0]), (b, tokens[1]))):
            found.append(None)
            continue
        links, j = [], 0
        for x in a:
            while b[j][2] <= x[1]:
                j += 1
            k = j
            while k < len(b) and b[k][1] < x[2]:
                links.append((x[0], b[k][0]))
                k += 1
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups, i, j = [], 0, 0
        for end in ends:
            sides = [[], []]
            while i < len(a) and a[i][2] <= end:
                sides[0].append(a[i][0])
                i += 1
            while j < len(b) and b[j][2] <= end:
                sides[1].append(b[j][0])
                j += 1
            groups.append("|".join(",".join(map(str, s)) for s in sides))
        found.append((len(a), len(b), ";".join(groups), len(groups), links))
    counts = Counter(pair for f in found if f for pair in set(f[4]))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    return [
        NOTHING | {"groups": ""}
        if f is None
        else {
            "n_a": f[0], "n_b": f[1], "groups": f[2], "n_groups": f[3], "n_links": len(f[4]),
            "n_best": sum(counts[x] == highest[x[0]] for x in f[4]), "count_sum": sum(counts[x] for x in f[4]),
        }
        for f in found
    ]


TEXTS = [
    *rows.ODD_TEXTS, *(rows.prose(i, 3 + 17 * i % 400) for i in range(60)), *[rows.prose(4, 50)] * 5,
    "a▁b", "▁", " lead", "trail  ", "tabs\t\there", "<s> </s> <|endoftext|>", "x" * 3_000, "naïve​joiner", "日本語 の テキスト", "é é ﬁ Å",
]


def test_equals_plain_comparison(spark, paths):
    docs = rows.documents(spark, TEXTS)
    got = {r["doc_id"]: r.asDict() for r in alignment.align(docs, *paths).collect()}
    assert len(got) == len(TEXTS)
    for doc_id, want in enumerate(expected(TEXTS, paths), 1):
        assert got[doc_id] == {"doc_id": doc_id, **want}, TEXTS[doc_id - 1]


def test_forgetting_and_few_shared_pairs_change_nothing(spark, paths, monkeypatch):
    docs = rows.documents(spark, TEXTS)
    want = {r["doc_id"]: (r["n_best"], r["count_sum"]) for r in alignment.align(docs, *paths).collect()}
    texts = [(t or "").encode() for t in TEXTS]
    whole, small = alignment.Aligner(*paths), alignment.Aligner(*paths)
    monkeypatch.setattr(alignment, "KEPT_WINDOWS", 3)
    for i, text in enumerate(texts):
        assert [x.to_pylist() for x in small([text], str)] == [x.slice(i, 1).to_pylist() for x in whole(texts, str)]
    columns = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<struct<a:int,b:int,times:int>>"
    numbered = docs.withColumn("row", F.col("doc_id"))
    aligned = alignment.map_texts(numbered, ["row"], columns, lambda x: alignment.aligner(*paths)(x, str)).cache()
    counts = alignment.pair_counts(aligned)
    assert counts.where(F.col("n_docs") >= alignment.least_shared(counts, 20)).count() <= 20
    scores = {r["row"]: (r["n_best"], r["count_sum"]) for r in alignment.linked_scores(aligned, counts, rows=20).collect()}
    assert scores == {i: x for i, x in want.items() if x != (0, 0)}


def test_words_are_remembered_once(paths):
    """Each different window is kept with its alignment only, not also with the ids of either tokenizer."""
    aligner = alignment.Aligner(*paths)
    before = [len(encoder.known) for encoder in aligner.encoders]
    aligner([rows.prose(901, 300).encode()], str)
    assert [len(encoder.known) for encoder in aligner.encoders] == before


def test_odd_rows(odd, no_documents, paths):
    assert alignment.align(odd, *paths).count() == odd.count()
    assert alignment.align(no_documents, *paths).count() == 0


def test_query_covers_the_whole_table(spark, data_dir, paths):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    got = {r["doc_id"]: r.asDict() for r in alignment.aligned_documents(spark, root).collect()}
    assert len(got) == len(docs)
    for (doc_id, _), want in zip(docs, expected([r["text"] for r in docs], paths)):
        groups = want.pop("groups")
        want["groups_sha256"] = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert got[doc_id] == {"doc_id": doc_id, **want}
