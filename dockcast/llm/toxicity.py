"""Toxicity scores by a small recurrent network over words and their characters.

A bidirectional gated recurrent network reads windows of words; attention pools its
states to one score. All overlapping windows of a text are scored, and the worst one
counts. The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import documents, map_texts

WINDOW, STRIDE = 64, 32  # words
HIDDEN = 8  # states of each direction
WIDTH = 6  # of a word's and of a character group's embedding
WORD_ROWS, CHAR_ROWS = 1 << 14, 1 << 12
FOLDS = 4
EDGES = b".,;:!?|\"'()[]{}#*$%&<>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words without punctuation around them."""
    return [w.strip(EDGES) for w in text.lower().split()]


@dataclass
class Words:
    """Distinct words: rows of the embedding tables, and how telling each word was in training."""

    row: np.ndarray
    chars: np.ndarray
    first: np.ndarray
    evidence: np.ndarray


def look_up(words: list[bytes], evidence: np.ndarray) -> Words:
    """Hashes words and their groups of three characters (with a space around the word)."""
    row = np.fromiter((xxhash.xxh3_64_intdigest(w) % WORD_ROWS for w in words), np.int64, len(words))
    joined = np.frombuffer(b"".join(b" " + w + b"  " for w in words) + b"  ", np.uint8).astype(np.int64)
    chars = (joined[:-2] * 961 + joined[1:-1] * 31 + joined[2:]) * 2654435761 % (1 << 32) % CHAR_ROWS
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 3
    return Words(row, chars, np.r_[0, np.cumsum(sizes)[:-1]], evidence)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def windows(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows over a text's word ids; -1 fills the last one."""
    starts = range(0, max(1, len(ids) - (WINDOW - STRIDE)), STRIDE)
    padded = np.r_[ids, np.full(WINDOW, -1, np.int64)]
    return np.stack([padded[s : s + WINDOW] for s in starts])


@dataclass
class Network:
    """The weights, and the evidence of each word seen often enough in training."""

    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    evidence: dict[bytes, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        draw = np.random.default_rng(self.seed)
        inputs = 2 * WIDTH + 1
        shapes = {
            "word": (WORD_ROWS, WIDTH), "char": (CHAR_ROWS, WIDTH), "into": (inputs, 6 * HIDDEN), "bias": (6 * HIDDEN,),
            "over": (2, HIDDEN, 3 * HIDDEN), "look": (2 * HIDDEN,), "out": (2 * HIDDEN,), "level": (1,),
        }
        scale = {"word": 0.05, "char": 0.05, "bias": 0.0, "level": 0.0}
        self.weights = {k: (draw.normal(size=s) * scale.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}

    def inputs(self, words: Words) -> np.ndarray:
        """Each word's input: its embedding, the mean of its character groups, its evidence."""
        sizes = np.diff(np.r_[words.first, len(words.chars)])[:, None]
        chars = np.add.reduceat(self.weights["char"][words.chars], words.first, axis=0) / sizes
        return np.concatenate([self.weights["word"][words.row], chars, words.evidence[:, None]], axis=1, dtype=np.float32)

    def forward(self, x: np.ndarray, ids: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """The score (before the sigmoid) of each window of word ids; ``x`` has the words' inputs."""
        w, n = self.weights, len(ids)
        there = ids >= 0
        given = (x @ w["into"] + w["bias"]).reshape(-1, 2, 3 * HIDDEN)
        state, states, steps = np.zeros((2, n, HIDDEN), np.float32), np.empty((WINDOW, 2, n, HIDDEN), np.float32), []
        for t in range(WINDOW):
            back = WINDOW - 1 - t
            a = np.stack([given[ids[:, t], 0], given[ids[:, back], 1]])
            on = np.stack([there[:, t], there[:, back]])[:, :, None]
            b = state @ w["over"]
            gates = sigmoid(a[..., : 2 * HIDDEN] + b[..., : 2 * HIDDEN])
            reset, hold = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(a[..., 2 * HIDDEN :] + reset * b[..., 2 * HIDDEN :])
            if keep:
                steps.append((state, b[..., 2 * HIDDEN :], reset, hold, new, on))
            state = np.where(on, new + hold * (state - new), state)
            states[t, 0], states[back, 1] = state
        both = states.transpose(2, 0, 1, 3).reshape(n, WINDOW, 2 * HIDDEN)
        look = np.where(there, both @ w["look"], -1e9)
        look = np.exp(look - look.max(axis=1, keepdims=True))
        look /= look.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", look, both)
        return pooled @ w["out"] + w["level"], {"both": both, "look": look, "pooled": pooled, "steps": steps}

    def gradients(self, words: Words, ids: np.ndarray, wanted: np.ndarray, on: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy between the windows' scores and ``wanted``.

        Embeddings count only where ``on`` is set, so that the network can't rest on
        words it has merely memorised.
        """
        w, n = self.weights, len(ids)
        mask = np.where(np.arange(2 * WIDTH + 1) < 2 * WIDTH, on[:, None], 1).astype(np.float32)
        x = self.inputs(words) * mask
        score, seen = self.forward(x, ids, keep=True)
        both, look, pooled = seen["both"], seen["look"], seen["pooled"]
        d = ((sigmoid(score) - wanted) / n).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["out"], g["level"] = d @ pooled, d.sum(keepdims=True)
        d_pooled = d[:, None] * w["out"]
        d_look = look * np.einsum("nh,nth->nt", d_pooled, both - pooled[:, None])
        g["look"] = np.einsum("nt,nth->h", d_look, both)
        d_both = (look[:, :, None] * d_pooled[:, None] + d_look[:, :, None] * w["look"]).reshape(n, WINDOW, 2, HIDDEN)
        carried = np.zeros((2, n, HIDDEN), np.float32)
        d_given = np.zeros((len(x), 2, 3 * HIDDEN), np.float32)
        for t in reversed(range(WINDOW)):
            back = WINDOW - 1 - t
            before, inner, reset, hold, new, there = seen["steps"][t]
            d_state = carried + np.stack([d_both[:, t, 0], d_both[:, back, 1]])
            live = d_state * there
            d_new = live * (1 - hold) * (1 - new**2)
            d_hold = live * (before - new) * hold * (1 - hold)
            d_reset = d_new * inner * reset * (1 - reset)
            d_b = np.concatenate([d_reset, d_hold, d_new * reset], axis=2)
            g["over"] += before.transpose(0, 2, 1) @ d_b
            carried = d_state * ~there + live * hold + d_b @ w["over"].transpose(0, 2, 1)
            d_a = np.concatenate([d_reset, d_hold, d_new], axis=2)
            np.add.at(d_given[:, 0], ids[:, t], d_a[0])
            np.add.at(d_given[:, 1], ids[:, back], d_a[1])
        flat = d_given.reshape(len(x), -1)
        g["into"], g["bias"] = x.T @ flat, flat.sum(axis=0)
        d_x = flat @ w["into"].T * mask
        np.add.at(g["word"], words.row, d_x[:, :WIDTH])
        sizes = np.diff(np.r_[words.first, len(words.chars)])
        np.add.at(g["char"], words.chars, np.repeat(d_x[:, WIDTH : 2 * WIDTH] / sizes[:, None], sizes, axis=0))
        return g

    def scores(self, texts: list[bytes], batch: int = 2048) -> np.ndarray:
        """The probability of the worst window of each whole text."""
        split = [words_of(t) or [b""] for t in texts]
        number = {w: i for i, w in enumerate(dict.fromkeys(w for ws in split for w in ws))}
        known = np.fromiter((self.evidence.get(w, 0.0) for w in number), np.float32, len(number))
        x = self.inputs(look_up(list(number), known))
        cut = [windows(np.fromiter(map(number.__getitem__, ws), np.int64, len(ws))) for ws in split]
        ids = np.concatenate(cut)
        found = np.concatenate([self.forward(x, ids[i : i + batch])[0] for i in range(0, len(ids), batch)])
        return sigmoid(np.maximum.reduceat(found, np.r_[0, np.cumsum([len(c) for c in cut])[:-1]]).astype(np.float64))


def word_evidence(present: np.ndarray, toxic: np.ndarray, rate: float) -> np.ndarray:
    """How far a word's share of toxic documents lies above chance, in spreads, scaled."""
    return np.clip((toxic - present * rate) / np.sqrt(present * rate * (1 - rate) + 1), -4, 8).astype(np.float32) / 4


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01, decay: float = 0.05, seed: int = 0) -> Network:
    """Fits the network; in each epoch a document learns by its worst window.

    A word's evidence for a training document comes from the other folds only, so
    the network learns how far to trust it. Without both classes, scores are the base rate.
    """
    net = Network(seed)
    labels = np.asarray(labels, np.float32)
    base = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    if not 0 < labels.sum() < len(labels):
        net.weights["out"][:] = 0
        net.weights["level"][:] = np.log(base / (1 - base))
        return net
    draw = np.random.default_rng(seed)
    split = [words_of(t) or [b""] for t in texts]
    number = {w: i for i, w in enumerate(dict.fromkeys(w for ws in split for w in ws))}
    size, fold = len(number), np.arange(len(texts)) % FOLDS
    counts = np.zeros((2, FOLDS, size), np.float32)
    ids = [np.fromiter(map(number.__getitem__, ws), np.int64, len(ws)) for ws in split]
    for i, f, y in zip(ids, fold, labels):
        once = np.unique(i)
        counts[0, f, once] += 1
        counts[1, f, once] += y
    whole = counts.sum(axis=1)
    net.evidence = {w: float(e) for w, e, n in zip(number, word_evidence(*whole, base), whole[0]) if n > 1}
    others = np.stack([word_evidence(*(whole - counts[:, f]), base) for f in range(FOLDS)])
    one = look_up(list(number), others[0])
    cut = [windows(i) for i in ids]
    every, owner = np.concatenate(cut), np.repeat(np.arange(len(cut)), [len(c) for c in cut])
    first = np.r_[0, np.cumsum([len(c) for c in cut])[:-1]]
    net.weights["level"][:] = np.log(base / (1 - base))
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.weights.items()}
    step = 0
    for _ in range(epochs):
        score = np.empty(len(every), np.float32)
        for f in range(FOLDS):
            x = net.inputs(Words(one.row, one.chars, one.first, others[f]))
            mine = np.flatnonzero(fold[owner] == f)
            for k in range(0, len(mine), 2048):
                score[mine[k : k + 2048]] = net.forward(x, every[mine[k : k + 2048]])[0]
        worst = np.lexsort((-score, owner))[first]
        order = draw.permutation(len(texts))
        for k in range(0, len(order), batch):
            docs = order[k : k + batch]
            seen = every[worst[docs]]
            # Number the batch's words anew, per fold, as their evidence differs.
            keyed = np.where(seen >= 0, seen + fold[docs][:, None] * size, -1)
            used, at = np.unique(keyed[keyed >= 0], return_inverse=True)
            local = np.full(keyed.shape, -1, np.int64)
            local[keyed >= 0] = at
            word = used % size
            spans = np.r_[one.first, len(one.chars)]
            lengths = spans[word + 1] - spans[word]
            starts = np.r_[0, np.cumsum(lengths)[:-1]]
            places = np.repeat(spans[word] - starts, lengths) + np.arange(lengths.sum())
            g = net.gradients(Words(one.row[word], one.chars[places], starts, others[used // size, word]), local, labels[docs], draw.random(len(used)) < 0.5)
            step += 1
            for name, (m, v) in moment.items():
                m += 0.1 * (g[name] - m)
                v += 0.01 * (g[name] ** 2 - v)
                net.weights[name] *= 1 - decay if name in ("word", "char") else 1
                net.weights[name] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 2500) -> Network:
    """Trains on at most ``max_documents`` labelled documents, drawn by a hash of their id."""
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([(r["text"] or "").encode() for r in rows], np.array([r["toxic"] for r in rows]))


def score(docs: DataFrame, net: Network) -> DataFrame:
    """(doc_id, score) of each whole text; empty and null texts score like a window without words."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    return map_texts(docs, ["doc_id"], "score double", lambda texts: [pa.array(shared.value.scores(texts))])


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of them, by id, is never trained on."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    net = fit(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return score(docs, net).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
