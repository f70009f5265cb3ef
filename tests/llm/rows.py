"""Small made-up documents for the operators' tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns beside those of documents, named like columns that operators use inside.
CLASHING = ["row", "size", "of", "n", "id", "print", "component_id", "host", "draw", "slot"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{c}` int" for c in CLASHING)
VOCABULARY = [a + b + c for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("na", "vi", "de", "po") for c in ("r", "s", "", "lt", "nd")]


def prose(seed: int, words: int) -> str:
    """Made-up words with line ends and full stops."""
    draw = random.Random(seed)
    return "".join(draw.choice(VOCABULARY) + draw.choice([" "] * 9 + [". ", "\n"]) for _ in range(words))


ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "two words", "Grüße, naïve café     日本語 🙂 é", "\x00\x1f<|endoftext|> \x85", "a " * 300,
    "same line\n" * 40, prose(1, 3), prose(2, 30_000), "x" * 20_000, "# $ % & " * 50,
]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None, ids: list[int | None] | None = None) -> DataFrame:
    """The texts as documents with ids from 1 on."""
    sources, ids = sources or ["a", "b", None, "c"], ids or list(range(1, len(texts) + 1))
    rows = [(i, t, "en", sources[k % len(sources)], len(t or ""), *[7] * len(CLASHING)) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts, each twice, plus a repeated row and a row without id."""
    texts = [*ODD_TEXTS, *ODD_TEXTS, prose(3, 80), prose(3, 80), prose(4, 90)]
    return documents(spark, texts, ids=[*range(1, len(texts) - 2), 5000, 5000, None])
