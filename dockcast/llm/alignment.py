"""Alignment of two tokenizers' ids over the same texts, with corpus-wide pair counts.

Neither tokenizer merges across a space that follows a word. So a text is cut there, and
the windows between such places are encoded and aligned on their own. Windows are mostly
single words, so a worker encodes and aligns each different one once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import documents, map_texts, materialize
from dockcast.llm.tokens import SPACE, Known, byte_characters, byte_level_encoder, piece_encoder, vocabulary

KEPT_WINDOWS = 1 << 20  # aligned windows that a worker remembers; about 300 MB
KEPT_LINKS = 1 << 23  # links in them
#: Text up to the next space that follows a character other than white space.
WINDOW = re.compile(f"[{SPACE}]*+[^{SPACE}]++(?:(?! )[{SPACE}]++[^{SPACE}]*+)*+|[{SPACE}]++")
SHARED_PAIRS = 1 << 19  # rows of the pair table that every executor may hold


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary file."""
    byte_of = {c: b for b, c in byte_characters().items()}
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    out = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        if all(c in byte_of for c in token):
            out[i] = bytes(byte_of[c] for c in token)
    return out


def piece_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a SentencePiece model."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    single = re.compile("<0x([0-9A-F]{2})>")
    return [bytes.fromhex(m[1]) if (m := single.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]


def overlaps(a: list[bytes], b: list[bytes]) -> Iterator[tuple[int, int, bool]]:
    """Places of each two tokens whose bytes overlap, and whether both end there."""
    i = j = 0
    ahead = len(a[0]) - len(b[0])  # how much further the A token reaches
    while True:
        yield i, j, not ahead
        next_a, next_b = ahead <= 0, ahead >= 0
        if next_a:
            i += 1
            if i == len(a):
                return
            ahead += len(a[i])
        if next_b:
            j += 1
            ahead -= len(b[j])


class Aligner:
    """Aligns lists of texts for one pair of vocabularies (a byte-level file and a SentencePiece model)."""

    def __init__(self, path_a: str, path_b: str):
        self.encoders = byte_level_encoder(path_a, markers=False), piece_encoder(path_b)
        self.tokens = byte_level_tokens(path_a), piece_tokens(path_b)
        self.forget()

    def forget(self) -> None:
        self.windows = Known(self.add)  # numbers of windows by their text; 0 if tokens don't give the text back
        self.texts = [""]  # the groups of a window
        self.sizes = array("i", [0, 0, 0])  # its A tokens, B tokens and groups
        self.links, self.first = array("q"), array("q", [0, 0])

    def add(self, window: str) -> int:
        """Encodes and aligns a window and numbers it."""
        a, b = (encoder.encode(window) for encoder in self.encoders)
        bytes_a, bytes_b = ([tokens[i] for i in ids] for tokens, ids in zip(self.tokens, (a, b)))
        if not b"".join(bytes_a) == b"".join(bytes_b) == window.encode():
            return 0
        groups, from_a, from_b, size_b = [], 0, 0, len(self.tokens[1])
        if len(a) == 1 or len(b) == 1:  # one token overlaps all of the other side
            self.links.extend([x * size_b + y for x in a for y in b])
            groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
        else:
            for i, j, closed in overlaps(bytes_a, bytes_b):
                self.links.append(a[i] * size_b + b[j])
                if closed:
                    groups.append(",".join(map(str, a[from_a : i + 1])) + "|" + ",".join(map(str, b[from_b : j + 1])))
                    from_a, from_b = i + 1, j + 1
        self.texts.append(";".join(groups))
        self.sizes.extend((len(a), len(b), len(groups)))
        self.first.append(len(self.links))
        return len(self.texts) - 1

    def cut(self, text: bytes) -> list[int]:
        """The numbers of a text's windows in order; none if a tokenizer doesn't give the text back."""
        spaced = " " + text.decode("utf-8", "replace")
        if not text or spaced.encode()[1:] != text:
            return []
        found = list(map(self.windows.__getitem__, WINDOW.findall(spaced)))
        if 0 in found:  # what one window lacks, another could still hold: the whole text decides
            found = [self.add(spaced)]
        return found if found[0] else []

    def __call__(self, texts: list[bytes], payload: Callable[[str], str]) -> list[pa.Array]:
        """n_a, n_b, n_groups, n_links, the payload of the groups, and the different links of each text."""
        if len(self.texts) > KEPT_WINDOWS or len(self.links) > KEPT_LINKS:
            self.forget()
        cuts, whole = [], []
        for text in texts:
            found = self.cut(text)
            cuts.append(np.array(found, np.int64))
            whole.append(payload(";".join(map(self.texts.__getitem__, found))) if found else "")
        window, owner = np.concatenate(cuts), np.repeat(np.arange(len(texts)), [len(x) for x in cuts])
        first, links = (np.frombuffer(x, np.int64) if len(x) else np.zeros(0, np.int64) for x in (self.first, self.links))
        sizes = np.frombuffer(self.sizes, np.int32).reshape(-1, 3)
        size = first[window + 1] - first[window]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        span = len(self.tokens[0]) * len(self.tokens[1])
        found, times = np.unique(np.repeat(owner, size) * span + links[np.repeat(first[window], size) + within], return_counts=True)
        of, pair = np.divmod(found, span)
        a, b = np.divmod(pair, len(self.tokens[1]))
        per_text = [np.bincount(owner, weights, len(texts)).astype(np.int64) for weights in (*sizes[window].T, size)]
        kinds = [pa.array(x.astype(np.int32)) for x in (a, b, times)]
        pairs = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), pa.StructArray.from_arrays(kinds, ["a", "b", "times"]))
        return [*map(pa.array, per_text), pa.array(whole), pairs]


@functools.cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner for each worker, so that its memory lasts over tasks."""
    return Aligner(path_a, path_b)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n_docs, best): how many texts link two ids, and whether a has no more frequent partner."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("n_docs"))
    counts = materialize(counts, "alignment")
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    return materialize(counts.join(highest, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best")), "alignment")


def least_shared(counts: DataFrame, rows: int) -> int:
    """The smallest power of two such that at most ``rows`` pairs are that frequent."""
    by_size = {r["power"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n_docs")).alias("power")).count().collect()}
    least = max(by_size, default=0) + 1
    while least and rows >= by_size.get(least - 1, 0):
        least -= 1
        rows -= by_size.get(least, 0)
    return 2**least


def linked_scores(aligned: DataFrame, counts: DataFrame, rows: int = SHARED_PAIRS) -> DataFrame:
    """(row, n_best, count_sum) of each text with links.

    The most frequent pairs, at most ``rows``, go to every executor; only links of
    the others are shuffled, and none of those is frequent enough to fill a task.
    """
    links = aligned.select("row", F.inline("links"))
    common = F.col("n_docs") >= least_shared(counts, rows)
    shared = F.broadcast(counts.where(common))
    score = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")]
    parts = [links.join(shared, ["a", "b"]).groupBy("row").agg(*score)]
    rare = counts.where(~common)
    if not rare.isEmpty():
        parts.append(links.join(shared, ["a", "b"], "left_anti").join(rare, ["a", "b"]).groupBy("row").agg(*score))
    both = functools.reduce(DataFrame.unionByName, parts)
    return both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align(docs: DataFrame, path_a: str, path_b: str, payload: str = "groups", value: Callable[[str], str] = str) -> DataFrame:
    """One row per document: its token counts, aligned groups and links, and how common the links are.

    A is a byte-level vocabulary file and B a SentencePiece model; both encode a space
    and the text. Groups are the shortest runs of A and B ids over the same bytes, as
    text (``a1,a2|b1;a3|b2,b3``) or what ``value`` makes of it. A link is a pair of
    tokens with bytes in common; its count is the number of documents that hold the
    two ids linked. ``n_best`` counts links to the most frequent partners of an A id.
    Null and empty texts, and texts that a tokenizer doesn't give back byte for byte,
    have no tokens: zeros and an empty ``payload``. Repeated rows count each.
    """
    columns = f"n_a bigint, n_b bigint, n_groups bigint, n_links bigint, `{payload}` string, links array<struct<a:int,b:int,times:int>>"
    numbered = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    aligned = materialize(map_texts(numbered, ["row", "doc_id"], columns, lambda texts: aligner(path_a, path_b)(texts, value)), "alignment")
    scores = linked_scores(aligned, pair_counts(aligned)).withColumnRenamed("row", "of")
    out = aligned.drop("links").join(scores, F.col("row") == F.col("of"), "left")
    score = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")]
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *score, payload)


def checksum(groups: str) -> str:
    """SHA-256 of a text's groups in lowercase hex."""
    return hashlib.sha256(groups.encode()).hexdigest()


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level and the piece vocabulary split each document, with a checksum of the aligned groups."""
    return align(documents(spark, root), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"), "groups_sha256", checksum)
