"""The stages hand documents on and end with packed sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.llm import rows


def test_stages(spark, vocabularies, tmp_path):
    copy = rows.prose(5, 200)
    texts = [*rows.ODD_TEXTS, *(rows.prose(100 + i, 150) for i in range(40)), copy, copy]
    root = str(tmp_path)
    rows.documents(spark, texts).write.parquet(f"{root}/documents.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, root)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert ids <= {12, *range(len(rows.ODD_TEXTS) + 1, len(texts))} and len(ids) >= 20


def test_no_documents(spark, vocabularies, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
