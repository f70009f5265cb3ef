"""Counts equal a plain restatement by patterns; a bad host takes its documents with it."""

from __future__ import annotations

import re
from collections import Counter

from dockcast.llm import quality
from tests.llm import rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_patterns(odd):
    texts = {r["doc_id"]: r["text"] for r in odd.collect()}
    found = quality.judge(odd).collect()
    assert len(found) == odd.count()
    for r in found:
        want = plain_counts(texts[r["doc_id"]])
        assert tuple(r[c] for c in quality.COUNTS) == want, r
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_bad_host_is_rejected_and_good_host_kept(spark):
    good = [rows.prose(i, 120) for i in range(60)]
    noisy = [" ".join(f"{w} #" for w in rows.prose(i, 80).split()) for i in range(100, 160)]
    docs = rows.documents(spark, good + noisy + [rows.prose(999, 100)])
    docs = docs.withColumn("source", docs.doc_id.between(61, 120).cast("string"))
    kept = {r["doc_id"] for r in quality.sound(docs).collect()}
    assert kept == {*range(1, 61), 121}
    assert {r["doc_id"] for r in quality.judge(docs).where("kept").collect()} == kept


def test_columns_stay_and_empty_tables_work(odd, no_documents):
    assert quality.sound(odd).columns == odd.columns
    assert quality.judge(no_documents).count() == quality.sound(no_documents).count() == 0
