"""Planted near-duplicate passages are found and removed; other documents stay as they are."""

from __future__ import annotations

from dockcast.llm import passages
from tests.llm import rows


def test_planted_passages_are_found(spark):
    shared = rows.prose(70, 80).split()
    changed = shared[:40] + ["other"] + shared[41:]
    texts = [
        rows.prose(71, 200) + " ".join(shared) + "\n" + rows.prose(72, 100),
        rows.prose(73, 90),
        rows.prose(74, 60) + " ".join(shared) + " " + rows.prose(75, 300),
        " ".join(changed),
        rows.prose(76, 400) + " ".join(shared[:30]),  # too short to count
        " ".join(shared).upper() + " " + rows.prose(77, 70),
    ]
    docs = rows.documents(spark, texts)
    found = passages.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} == {3, 4, 6}
    assert all(r["match_doc_id"] < r["doc_id"] and r["similarity"] >= 0.8 and r["n_words"] >= 50 for r in found)
    left = {r["doc_id"]: r["text"] for r in passages.without_repeats(docs).collect()}
    assert left.keys() == {1, 2, 3, 5, 6}
    assert all(left[i] == texts[i - 1] for i in (1, 2, 5))
    assert left[3].split() == (rows.prose(74, 60) + rows.prose(75, 300)).split()
    assert left[6].split() == rows.prose(77, 70).split()


def test_odd_rows_keep_their_columns(odd, no_documents):
    left = passages.without_repeats(odd)
    assert left.columns == odd.columns
    assert {None, 1, 2, 7, 5000} <= {r["doc_id"] for r in left.collect()}
    assert passages.without_repeats(no_documents).count() == passages.repeated_passages(no_documents).count() == 0

def test_later_copies_are_found_behind_looser_variants(spark):
    """With every 20th word changed, no 50 words of the earlier variants are similar enough."""
    texts, last = [], []
    for n in range(12):
        shared = rows.prose(800 + n, 60).split()
        loose = [[f"v{k}" if i % 20 == k else w for i, w in enumerate(shared)] for k in range(20)]
        texts += [rows.prose(1000 * n + k, 60) + " " + " ".join(v) + " " + rows.prose(1000 * n + 500 + k, 60) for k, v in enumerate([*loose, shared, shared])]
        last.append(len(texts))
    found = passages.repeated_passages(rows.documents(spark, texts)).collect()
    whole = {(r["doc_id"], r["match_doc_id"]) for r in found if r["first_word"] <= 60 and r["first_word"] + r["n_words"] >= 120}
    assert {(i, i - 1) for i in last} <= whole


def test_phrases_that_occur_twice_do_not_split_a_passage():
    phrase = "as has been said before".split()
    shared = rows.prose(81, 32).split() + phrase + rows.prose(82, 33).split()
    earlier = phrase + rows.prose(83, 40).split() + shared
    a, b = (passages.shingles([w.encode() for w in words]) for words in (shared, earlier))
    assert passages.shared_spans(a, b, 50, 0.8) == [(0, 70, 45, 1.0)]


def test_every_copy_within_a_document_is_found(spark):
    shared = rows.prose(84, 80)
    twice = rows.prose(85, 60) + " " + shared + " " + rows.prose(86, 500) + " " + shared + " " + rows.prose(87, 60)
    first, second = rows.documents(spark, [shared]), rows.documents(spark, [twice], ids=[2])
    left = passages.without_repeats(first.union(second)).where("doc_id = 2").first()
    assert left["text"].split() == (rows.prose(85, 60) + " " + rows.prose(86, 500) + " " + rows.prose(87, 60)).split()


def test_blocks_do_not_change_what_is_found(spark, monkeypatch):
    shared = rows.prose(88, 60).split()
    variants = [[f"v{k}" if i % 20 == k % 20 else w for i, w in enumerate(shared)] for k in range(12)]
    texts = [" ".join([*rows.prose(500 + k, 60).split(), *v, *rows.prose(600 + k, 60).split()]) for k, v in enumerate(variants * 2)]
    docs = rows.documents(spark, texts)
    monkeypatch.setattr(passages, "SOURCES", 3)
    monkeypatch.setattr(passages, "TARGETS", 4)
    assert {r["doc_id"] for r in passages.repeated_passages(docs).collect()} >= set(range(13, 25))


def test_short_passages_with_a_changed_word_are_found(spark):
    """Every passage has 50 to 60 words, one of them changed; all pairs compared directly are the measure."""
    texts = []
    for n in range(150):
        shared = rows.prose(2000 + n, 50 + n % 11).split()
        changed = [*shared]
        changed[n % len(shared)] = "other"
        texts += [" ".join([*rows.prose(3000 + 2 * n + k, 70).split(), *words, *rows.prose(4000 + 2 * n + k, 70).split()]) for k, words in enumerate((shared, changed))]
    prints = [passages.shingles(t.encode().split()) for t in texts]
    near = {(i + 1, j + 1) for i in range(len(texts)) for j in range(i) if passages.shared_spans(prints[i], prints[j], 50, 0.8)}
    found = {(r["doc_id"], r["match_doc_id"]) for r in passages.repeated_passages(rows.documents(spark, texts)).collect()}
    assert len(near) > 100
    assert found <= near
    assert len(found) >= 0.9 * len(near)
