"""Near-duplicate passages shared by different documents, and their removal.

A passage is a run of at least ``min_words`` words; two passages are near-duplicates
if their sets of word shingles have a Jaccard similarity of at least ``similarity``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockcast.llm.common import BATCH_BYTES, documents, group_starts, in_small_batches, materialize, text_chunks

WIDTH = 5  # words in a shingle
BANDS = 3  # joint signatures, of two hash functions each
PLACE_BITS = 28  # of a packed value: the place; the rest orders places by hash
NEAR = 4 * WIDTH  # shingles that a passage may skip or shift by at once
WORD = regex.compile(rb"[^\x20\x09-\x0D]+")


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingles(words: list[bytes], width: int = WIDTH) -> np.ndarray:
    """Hashes of the word shingles, the same in every process."""
    n = len(words) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    known = {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}
    ids = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    out = ids[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(0x100000001B3) + ids[k : k + n]
    return _mixed(out, 1)


def lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The place of the smallest value in each window of ``span`` values.

    That is the Cartesian tree's node for the window: all windows with one node form
    a compact window. Minima over powers of two are combined, for all windows at once.
    """
    packed = (values >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(values), dtype=np.uint64)
    done = 1
    while 2 * done <= span:
        packed = np.minimum(packed[:-done], packed[done:])
        done *= 2
    packed = np.minimum(packed[: len(packed) - (span - done)], packed[span - done :])
    return (packed & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


def joint_windows(hashes: np.ndarray, doc: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, place): runs of windows of ``span`` shingles that share both minima of a band.

    The place is that of the first minimum, which every window of the run covers. ``doc``
    numbers the document of each shingle; windows over two documents are left out.
    Overlaying the compact windows of two hash functions gives the runs.
    """
    if len(hashes) < span:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    whole = doc[span - 1 :] == doc[: len(doc) - span + 1]
    keys, at = [], []
    for band in range(BANDS):
        a, b = (lowest(_mixed(hashes, 2 + 2 * band + k), span) for k in (0, 1))
        new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | ~whole[:-1]] & whole
        start = np.flatnonzero(new)
        keys.append(_mixed(hashes[a[start]] * np.uint64(3) + hashes[b[start]], 100 + band))
        at.append(np.minimum(a, b)[start])
    return np.concatenate(keys), np.concatenate(at)


def _signatures(docs: DataFrame, span: int) -> DataFrame:
    """(key, sig, doc_id, at, of_id, of_at): joint windows, with repeats inside a batch already linked.

    Rows that are not linked yet have their signature in ``key`` alone.

    Per batch of documents, a signature goes on with its smallest document only; the
    others are linked to that one here (``of_id`` set, key spread), so a passage that a
    third of all documents share sends one document per batch to the signature's task.
    Of places less than ``span`` words apart, one stands for all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part, texts in text_chunks(batch, "text"):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                each = [shingles(t.lower().split()) for t in texts]
                sizes = np.array([len(x) for x in each])
                number = np.repeat(np.arange(len(each)), sizes)
                keys, at = joint_windows(np.concatenate(each), number, span)
                first = np.r_[0, np.cumsum(sizes)[:-1]]
                parts.append((keys, ids[number[at]].astype(np.int64), at - first[number[at]]))
            keys, doc, at = (np.concatenate(x) for x in zip(*parts))
            if not len(keys):
                continue
            order = np.lexsort((at, doc, keys))
            keys, doc, at = keys[order], doc[order], at[order]
            starts = group_starts(keys)
            head = np.repeat(starts, np.diff(np.r_[starts, len(keys)]))
            lead = doc == doc[head]
            show = np.r_[True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] // span != at[:-1] // span)]
            spread = np.where(lead, keys, _mixed(keys + doc.view(np.uint64), 7)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(spread[show]), pa.array(keys.view(np.int64)[show], mask=lead[show]), pa.array(doc[show]), pa.array(at[show])]
                + [pa.array(x[head][show], mask=lead[show]) for x in (doc, at)],
                names=["key", "sig", "doc_id", "at", "of_id", "of_at"],
            )

    slim = in_small_batches(docs).where("doc_id is not null").select("doc_id", "text")
    return slim.mapInArrow(run, "key bigint, sig bigint, doc_id bigint, at bigint, of_id bigint, of_at bigint")


def _links(signatures: DataFrame) -> DataFrame:
    """(sig, doc_id, at, of_id, of_at): each signature's documents linked to a smaller one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["sig", "doc_id", "at", "of_id", "of_at"]
        last = None  # signature, document and place that lead the group which the batch before ended in
        for batch in batches:
            linked = batch.filter(batch.column("of_id").is_valid()).select(names)
            if linked.num_rows:
                yield linked
            open_rows = batch.filter(batch.column("of_id").is_null())
            key, doc, at = (open_rows.column(k).to_numpy() for k in ("key", "doc_id", "at"))
            if not len(key):
                continue
            if last is not None:
                key, doc, at = (np.r_[x, y] for x, y in zip(last, (key, doc, at)))
            starts = group_starts(key)
            head = np.repeat(starts, np.diff(np.r_[starts, len(key)]))
            last = tuple(x[starts[-1]] for x in (key, doc, at))
            show = doc != doc[head]
            if show.any():
                out = key[show], doc[show], at[show], doc[head][show], at[head][show]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=names)

    ordered = signatures.repartition("key").sortWithinPartitions("key", "doc_id", "at")
    return ordered.mapInArrow(run, "sig bigint, doc_id bigint, at bigint, of_id bigint, of_at bigint")


def _common(a: np.ndarray, b: np.ndarray, i: int, places: np.ndarray) -> np.ndarray:
    """How many values from a[i] on equal those from each of b's places on."""
    power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(len(a), len(b)), 0x9E3779B97F4A7C15, np.uint64)])
    sums = [np.r_[np.uint64(0), np.cumsum(x * power[: len(x)])] for x in (a, b)]
    low, high = np.ones(len(places), np.int64), np.minimum(len(a) - i, len(b) - places)
    while (low < high).any():
        n = (low + high + 1) // 2
        same = (sums[0][i + n] - sums[0][i]) * power[places] == (sums[1][places + n] - sums[1][places]) * power[i]
        low, high = np.where(same, n, low), np.where(same, high, n - 1)
    return low


def aligned(sa: np.ndarray, sb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in sa, place in sb) of the shingles of sa that sb holds too.

    Of a shingle's places in sb, the one that continues the text before it counts, or
    else the one from which most text agrees. A few shingles found elsewhere, within
    text that goes on after them, are left out.
    """
    order = np.argsort(sb, kind="stable")
    first, last = (np.searchsorted(sb[order], sa, side) for side in ("left", "right"))
    hit = np.flatnonzero(last > first)
    place = order[first[hit]]
    k = 0 if (last - first > 1).any() else len(hit)
    while k < len(hit):
        i = hit[k]
        places = order[first[i] : last[i]]
        if len(places) > 1:
            away = np.abs(places - (place[k - 1] + i - hit[k - 1])) if k else places
            if not k or i - hit[k - 1] > NEAR or away.min() > NEAR:
                agree = _common(sa, sb, i, places)
                places, away = places[agree == agree.max()], away[agree == agree.max()]
            places = places[[away.argmin()]]
        j = places[0]
        n = min(len(sa) - i, len(sb) - j)
        differ = sa[i : i + n] != sb[j : j + n]
        n = int(differ.argmax()) if differ.any() else n
        place[k : k + n] = np.arange(j, j + n)
        k += n
    shift = place - hit
    starts = np.flatnonzero(np.r_[True, np.abs(np.diff(shift)) > NEAR]) if len(hit) else hit
    if len(starts) > 2:
        sizes = np.diff(np.r_[starts, len(hit)])
        stray = np.zeros(len(starts), bool)
        stray[1:-1] = (sizes[1:-1] < WIDTH) & (np.abs(shift[starts[2:]] - shift[starts[1:-1] - 1]) <= NEAR)
        keep = ~np.repeat(stray, sizes)
        hit, place = hit[keep], place[keep]
    return hit, place


def shared_spans(sa: np.ndarray, sb: np.ndarray, min_words: int, similarity: float) -> list[tuple[int, int, int, float]]:
    """(first word in a, words, first word in b, similarity) of near-duplicate passages of two
    texts, given their shingles.

    Shingles of a that b holds too are joined over short gaps; a span whose sets are not
    similar enough is split at its widest gap and tried again.
    """
    least = min_words - WIDTH + 1
    if min(len(sa), len(sb)) < 1:
        return []
    hit, place = aligned(sa, sb)
    out, tasks = [], [(0, len(hit))]
    while tasks:
        i, j = tasks.pop()
        if j <= i or hit[j - 1] - hit[i] + 1 < least:
            continue
        gaps = np.diff(hit[i:j])
        jumps = np.abs(np.diff(place[i:j]) - gaps)
        # A word changed breaks WIDTH shingles; text moved elsewhere in b shows as a jump.
        cost = np.maximum(gaps - 1, jumps)
        ours, theirs = set(sa[hit[i] : hit[j - 1] + 1].tolist()), place[i:j]
        same = set(sb[theirs.min() : theirs.max() + 1].tolist())
        score = len(ours & same) / len(ours | same)
        if score >= similarity and (not len(cost) or cost.max() <= NEAR):
            out.append((int(hit[i]), int(hit[j - 1] - hit[i] + WIDTH), int(theirs.min()), score))
        elif len(cost) and cost.max() > 0:
            k = i + int(cost.argmax()) + 1
            tasks += [(i, k), (k, j)]
    return sorted(out)


FOUND = ["doc_id", "first_word", "n_words", "match_doc_id", "match_first_word", "similarity"]
FOUND_SQL = ", ".join(f"{n} bigint" for n in FOUND[:-1]) + ", similarity double"
SOURCES, TARGETS = 500, 5000  # places of one signature that a block compares
SLACK = 0.04  # a passage's best window may hold that much less than the passage
PRINT = np.dtype("<u4")  # how shingles travel: the upper half of their hashes


def _stretches(docs: DataFrame, wanted: DataFrame, schema: str, reach: int) -> DataFrame:
    """The places of ``wanted`` (id, places) with the shingles around them, as ``schema``.

    A place is a struct that holds ``lo`` and ``hi``. Each text is read once for all of
    its places, and only hashes of shingles travel on, from ``reach`` before lo to
    ``reach`` after hi.
    """
    fields = StructType.fromDDL(schema)
    kinds = to_arrow_schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_chunks(batch, "text"):
                rows, used = [], 0
                for places, text in zip(part.column("places"), texts):
                    prints = (shingles(text.lower().split()) >> np.uint64(32)).astype(PRINT)
                    for place in places:
                        row = place.as_py()
                        row["lo"] = max(row["lo"] - reach, 0)
                        row["prints"] = prints[row["lo"] : row["hi"] + reach].tobytes()
                        rows.append(row)
                        used += len(row["prints"]) + 100
                        if used > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, used = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id").select("text", "places")
    return texts.mapInArrow(cut, schema)


def _against_first(docs: DataFrame, links: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Near-duplicate passages of the linked documents; each pair of documents is compared once."""
    near = links.groupBy("doc_id", "of_id").agg(
        F.min("at").alias("lo"), F.max("at").alias("hi"), F.min("of_at").alias("of_lo"), F.max("of_at").alias("of_hi")
    )
    pairs = materialize(near, "passages")
    # The words around the shared windows, from either side; a passage may reach beyond them.
    sides = [("doc_id", "lo", "hi", 0), ("of_id", "of_lo", "of_hi", 1)]
    ranges = [
        pairs.select(F.col(k).alias("id"), F.struct(F.col("doc_id").alias("a"), F.col("of_id").alias("b"), F.lit(side).alias("side"), F.col(lo).alias("lo"), F.col(hi).alias("hi")).alias("place"))
        for k, lo, hi, side in sides
    ]
    # A document that very many are linked to has one list for each part of the pairs.
    wanted = ranges[0].union(ranges[1]).withColumn("part", F.spark_partition_id()).groupBy("id", "part").agg(F.collect_list("place").alias("places"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ours = None
        for batch in batches:
            rows = []
            for a, b, side, lo, _, prints in zip(*(batch.column(k).to_pylist() for k in range(6))):
                prints = np.frombuffer(prints, PRINT).astype(np.uint64)
                if side == 0:
                    ours = a, b, lo, prints
                elif ours and ours[:2] == (a, b):
                    for first, n, at, score in shared_spans(ours[3], prints, min_words, similarity):
                        rows.append((a, ours[2] + first, n, b, lo + at, score))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=FOUND)

    cuts = _stretches(docs, wanted.drop("part"), "a bigint, b bigint, side int, lo bigint, hi bigint, prints binary", 3 * min_words)
    together = cuts.repartition("a", "b").sortWithinPartitions("a", "b", "side")
    return together.mapInArrow(compare, FOUND_SQL)


def _against_others(docs: DataFrame, links: DataFrame, found: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """Near-duplicates of the linked places that ``found`` does not cover, among all
    documents with their signature.

    A place whose passage equals the one it is linked to is represented by that one. A
    signature's places are dealt into blocks, so a common one is shared by many tasks; in
    a block, a place is compared with earlier documents, the most alike first, until one
    matches.
    """
    known = found.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words", "match_doc_id", "similarity")).alias("known"))

    def covered(which: Callable[[Column], Column]) -> Column:
        inside = F.exists("known", lambda s: (F.col("at") >= s["first_word"]) & (F.col("at") < s["first_word"] + s["n_words"]) & which(s))
        return F.coalesce(inside, F.lit(False))

    same = covered(lambda s: (s["similarity"] == 1) & (s["match_doc_id"] == F.col("of_id")))
    state = links.join(known, "doc_id", "left").select("sig", "doc_id", "at", "of_id", "of_at", (~covered(lambda s: F.lit(True))).cast("int").alias("source"), same.alias("same"))
    state = state.where("not same")
    places = state.select("sig", F.col("doc_id").alias("id"), "at", "source").union(state.select("sig", "of_id", "of_at", F.lit(0)))
    places = materialize(places.groupBy("sig", "id", "at").agg(F.max("source").alias("source")), "passages")
    # Per signature: how many places look for a match, and in how many documents. With one
    # other document, which did not match, there is nothing left to compare.
    sizes = places.groupBy("sig").agg(F.sum("source").alias("sources"), F.count("*").alias("targets"), F.min("id").alias("a"), F.max("id").alias("b"), F.max(F.when(F.col("source") == 0, F.col("id"))).alias("c"))
    sizes = sizes.where("sources > 0 and a < b and (sources > 1 or c > a)")
    sizes = sizes.select("sig", F.ceil(F.col("sources") / SOURCES).cast("int").alias("rows"), F.ceil(F.col("targets") / TARGETS).cast("int").alias("columns"))
    members = places.join(sizes, "sig").select("id", F.struct("sig", "id", "at", "source", "rows", "columns", F.col("at").alias("lo"), F.col("at").alias("hi")).alias("place"))
    wanted = members.groupBy("id").agg(F.collect_list("place").alias("places"))
    cuts = _stretches(
        docs, wanted, "sig bigint, id bigint, at bigint, source int, `rows` int, columns int, lo bigint, hi bigint, prints binary", 2 * min_words
    )
    row, column = (F.pmod(F.xxhash64("id", "at"), F.col(k)).cast("int") for k in ("rows", "columns"))

    def cell(row: Column, column: Column, source: Column, target: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"), source.alias("source"), target.alias("target"))

    yes, no, zero, is_source = F.lit(True), F.lit(False), F.lit(0), F.col("source") == 1
    as_target = F.transform(F.sequence(zero, F.col("rows") - 1), lambda r: cell(r, column, no, yes))
    as_source = F.transform(F.sequence(zero, F.col("columns") - 1), lambda c: cell(row, c, yes, no))
    spread = F.when(is_source, F.concat(as_target, as_source)).otherwise(as_target)
    cells = F.when((F.col("rows") == 1) & (F.col("columns") == 1), F.array(cell(zero, zero, is_source, yes))).otherwise(spread)
    dealt = cuts.select("sig", "id", "at", "lo", "prints", F.explode(cells).alias("cell"))
    dealt = dealt.select("sig", "cell.row", "cell.column", "cell.source", "cell.target", "id", "at", "lo", "prints")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members = None, []
        for batch in batches:
            out = []
            for *key, source, target, doc, at, lo, prints in zip(*(c.to_pylist() for c in batch.columns)):
                if key != block:
                    out += _matches(members, min_words, similarity)
                    block, members = key, []
                members.append((source, target, doc, at, lo, np.frombuffer(prints, PRINT).astype(np.uint64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=FOUND)
        out = _matches(members, min_words, similarity)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=FOUND)

    together = dealt.repartition("sig", "row", "column").sortWithinPartitions("sig", "row", "column", "id", "at")
    return together.mapInArrow(compare, FOUND_SQL)


def _matches(members: list[tuple], min_words: int, similarity: float) -> list[tuple]:
    """Passages of a block's sources, each compared with earlier targets until one matches.

    Only targets that hold enough shingles of a window around the place, of a passage's
    least length, are looked at closely, those that hold most of one first.
    """
    span = min_words - WIDTH + 1
    if len(members) < 2:
        return []
    out = []
    every = np.concatenate([m[5] for m in members])
    order = np.argsort(every, kind="stable")
    every, owner = every[order], np.repeat(np.arange(len(members)), [len(m[5]) for m in members])[order]
    docs, targets = np.array([m[2] for m in members]), np.array([m[1] for m in members])
    for source, _, doc, at, lo, ours in members:
        if not source or len(ours) < span:
            continue
        # Each different shingle counts once, where it occurs first.
        new = np.zeros(len(ours), bool)
        new[np.unique(ours, return_index=True)[1]] = True
        at_new = np.flatnonzero(new)
        before = np.r_[0, np.cumsum(new)]
        # The windows that cover the place: one of them is what the signature stands for.
        begin = np.arange(min(max(at - lo - span + 1, 0), len(ours) - span), min(at - lo, len(ours) - span) + 1)
        different = np.maximum(before[begin + span] - before[begin], 1)
        least = (similarity - SLACK) * different.min()
        first, last = (np.searchsorted(every, ours[new], side) for side in ("left", "right"))
        sizes = last - first
        holders = owner[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        near = (np.bincount(holders, minlength=len(members)) >= least) & targets & (docs < doc)
        if not near.any():
            continue
        number = np.cumsum(near) - 1
        shown = near[holders]
        held = np.zeros((int(near.sum()), len(ours) + 1), np.int32)
        held[number[holders[shown]], np.repeat(at_new, sizes)[shown] + 1] = 1
        held = held.cumsum(axis=1)
        held = held[:, begin + span] - held[:, begin]
        # Any change within a passage also gives the other side new shingles.
        most = (held / (different + np.where(held < different, WIDTH - 1, 0))).max(axis=1)
        near = np.flatnonzero(near)
        for k in np.argsort(-most, kind="stable"):
            if most[k] < similarity - SLACK:
                break
            _, _, of, _, of_lo, theirs = members[near[k]]
            spans = shared_spans(ours, theirs, min_words, similarity)
            out += [(doc, lo + start, n, of, of_lo + place, score) for start, n, place, score in spans]
            if any(lo + start <= at < lo + start + n for start, n, _, _ in spans):
                break
    return out


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """One row per near-duplicate passage: doc_id, first_word, n_words, match_doc_id,
    match_first_word and similarity; the match is in a document with a smaller doc_id.

    A passage that has earlier near-duplicates is linked to at least one, not to all. A-Z
    are lowered. Rows without doc_id are left alone; rows with equal doc_id are one document.
    Candidates share both minima of a band; each is checked on the shingles around it, first
    against one document with its signature and, where that fails, against the others.
    Null and empty texts, and texts of fewer than ``min_words`` words, have no passages.
    """
    links = materialize(_links(_signatures(docs, min_words - WIDTH + 1)), "passages")
    found = materialize(_against_first(docs, links, min_words, similarity), "passages")
    return found.union(_against_others(docs, links, found, min_words, similarity)).distinct()


def drop_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans (first word, words) and the space after them."""
    at = [m.start() for m in WORD.finditer(text)] + [len(text)]
    out, done = [], 0
    for first, n in sorted(spans):
        begin, end = at[min(first, len(at) - 1)], at[min(first + n, len(at) - 1)]
        out.append(text[done : max(begin, done)])
        done = max(done, end)
    return b"".join([*out, text[done:]])


def without_repeats(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` without passages that have a near-duplicate in a document with a smaller doc_id.

    All columns stay, ``n_chars`` (if there) follows the text, and documents of which
    nothing is left go. Other documents are returned unchanged.
    """
    found = repeated_passages(docs, min_words, similarity)
    spans = materialize(
        found.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set(F.struct("first_word", "n_words")).alias("_spans")), "passages"
    )

    @F.pandas_udf("string")
    def cleaned(text: pd.Series, first: pd.Series, n: pd.Series) -> pd.Series:
        rows = zip(text, first, n)
        return pd.Series([drop_words(t.encode(), list(zip(f, k))).decode() for t, f, k in rows], dtype=object)

    # As a call that must not be repeated, it runs once for both the column and the filter.
    once = cleaned.asNondeterministic()
    joined = docs.join(spans, F.col("doc_id") == F.col("_of"), "left")
    untouched = joined.where("_spans is null").select(docs.columns)
    new = joined.where("_spans is not null").withColumn("text", once("text", "_spans.first_word", "_spans.n_words"))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return untouched.union(new.where(F.length(F.trim("text")) > 0).select(docs.columns))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that nearly repeat a passage of an earlier document."""
    return repeated_passages(documents(spark, root))
