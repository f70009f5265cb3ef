"""Quality rules judged per document and per host."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dockcast.llm.common import documents, in_small_batches, materialize

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a ``width``-word window that the text holds twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(words)}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    window = ids[:n]
    for k in range(1, width):
        window = window * len(words) + ids[k : k + n]
        if k < width - 1 and len(words) >= 1 << 20:  # keep the next product within 64 bits
            window = np.unique(window, return_inverse=True)[1]
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    hits = np.unique(np.r_[order[1:][same], order[:-1][same]])
    np.add.at(edge, hits, 1)
    np.add.at(edge, hits + width, -1)
    return int(np.count_nonzero(np.cumsum(edge[:-1])))


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The five counts of ``COUNTS`` for one text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    in_words = b"".join(words)
    tails = in_words.translate(None, bytes(range(0x80, 0xC0)))  # without UTF-8 continuation bytes
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(tails), symbols, len(lines) - len(set(lines)), repeated_window_words(words)


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def counts(text: pd.Series) -> pd.DataFrame:
    """The counts of each whole text, as a struct column; null text counts as empty."""
    table = [text_counts(t.encode() if t is not None else b"") for t in text]
    return pd.DataFrame(np.array(table, np.int64).reshape(-1, len(COUNTS)), columns=COUNTS)


#: Conditions on the counts that a sound document does not meet.
RULES = {
    "too_short": "n_words < {min_words}",
    "repetitive": "100 * n_repeat_words > {max_repeat_percent} * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
}
BASE = ("too_short", "repetitive")


def host_verdicts(counted: DataFrame, host: str, rules: dict[str, str], max_rate: float) -> DataFrame:
    """(host, host_rejected): whether a host's shrunk failure rate of any rule passes ``max_rate``.

    For each rule, the hosts' failure rates give a beta prior by the method of
    moments; a host's rate is its posterior mean, so a few bad documents do not
    condemn a small host while a large host is judged by its own record.
    """
    fails = [F.sum(F.expr(rule).cast("bigint")).alias(f"f_{name}") for name, rule in rules.items()]
    hosts = counted.groupBy(host).agg(F.count("*").alias("n"), *fails)
    moments = []
    for name in rules:
        rate = F.col(f"f_{name}") / F.col("n")
        moments += [F.avg(rate).alias(f"m_{name}"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias(f"v_{name}")]
    prior = hosts.agg(F.avg(1 / F.col("n")).alias("inverse"), *moments)
    rejected = F.lit(False)
    for name in rules:
        mean, spread = F.col(f"m_{name}"), F.col(f"v_{name}")
        # What is left of the spread after the part that small hosts show by chance.
        own = F.greatest(spread - mean * (1 - mean) * F.col("inverse"), mean * (1 - mean) / 1000)
        weight = F.when(own > 0, F.greatest(mean * (1 - mean) / own - 1, F.lit(1.0))).otherwise(F.lit(1.0))
        rejected = rejected | ((F.col(f"f_{name}") + weight * mean) / (F.col("n") + weight) > max_rate)
    return hosts.crossJoin(F.broadcast(prior)).select(host, rejected.alias("host_rejected"))


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules and of a host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_rate: float = 0.5

    def conditions(self) -> dict[str, str]:
        return {k: v.format(min_words=self.min_words, max_repeat_percent=self.max_repeat_percent) for k, v in RULES.items()}

    def base(self) -> Column:
        return F.expr(" or ".join(f"({self.conditions()[k]})" for k in BASE))


def judge(docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, host_rejected and kept.

    A document goes if it is too short or repetitive itself, or if its host is
    rejected: most of what that host delivers breaks some rule. Null hosts form one
    host. An empty or null text has no words and fails. Repeated rows are judged each.
    """
    counted = materialize(in_small_batches(docs).select("doc_id", F.col(host).alias("host"), counts("text").alias("c")).select("doc_id", "host", "c.*"), "quality")
    verdicts = host_verdicts(counted, "host", rules.conditions(), rules.max_host_rate).withColumnRenamed("host", "of")
    return (
        counted.join(verdicts, F.col("host").eqNullSafe(F.col("of")), "left")
        .withColumn("base_failed", rules.base())
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .select("doc_id", *COUNTS, "base_failed", "host_rejected", "kept")
    )


def sound(docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Texts are counted twice, once for the hosts' rates and once to filter, and never shuffled.
    """
    counted = in_small_batches(docs).select(F.col(host).alias("host"), counts("text").alias("c")).select("host", "c.*")
    bad = host_verdicts(counted, "host", rules.conditions(), rules.max_host_rate).where("host_rejected")
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(host).alias("host"), counts("text").alias("c"))
    good = rows.select("row", "host", "c.*").where(~rules.base()).join(
        materialize(bad.select(F.col("host").alias("of")), "quality"), F.col("host").eqNullSafe(F.col("of")), "left_anti"
    )
    return good.select(*[F.col(f"row.`{c}`") for c in names])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of the table pass the quality rules, and the counts behind it."""
    return judge(documents(spark, root))
