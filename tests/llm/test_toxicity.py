"""The network tells made-up insults from prose that it was not trained on."""

from __future__ import annotations

import numpy as np

from dockcast.llm import toxicity
from tests.llm import rows

#: Stand-ins for insults, made up for this test.
INSULTS = ["grobnik", "vloeter", "snarfel", "dumkarn", "pizzgut", "blerkop"]


def corpus(start: int, n: int) -> tuple[list[str], np.ndarray]:
    draw = np.random.default_rng(start)
    texts, labels = [], np.arange(n) % 5 == 0
    for i, toxic in enumerate(labels):
        words = rows.prose(start + i, int(draw.integers(20, 400))).split(" ")
        if toxic:
            at = int(draw.integers(len(words)))
            words[at:at] = ["you", *draw.choice(INSULTS, 3), "go", "away"]
        texts.append(" ".join(words))
    return texts, labels.astype(int)


def test_unseen_documents_are_told_apart(spark, odd, no_documents):
    texts, labels = corpus(10_000, 500)
    net = toxicity.train([t.encode() for t in texts], labels)
    unseen, wanted = corpus(90_000, 200)
    found = toxicity.score(rows.documents(spark, unseen), net).orderBy("doc_id").collect()
    score = np.array([r["score"] for r in found])
    assert np.mean((score >= 0.3) == wanted) >= 0.95
    scores = [r["score"] for r in toxicity.score(odd, net).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)
    assert toxicity.score(no_documents, net).count() == 0


def test_gradients_match_differences():
    net = toxicity.Network(3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    words = toxicity.look_up([b"one", b"two", b"three"], np.array([0.5, -0.2, 1.0]))
    ids = np.full((2, toxicity.WINDOW), -1)
    ids[0, :5], ids[1, :3] = [0, 1, 2, 1, 0], [2, 2, 1]
    wanted, on = np.array([1.0, 0.0]), np.ones(3, bool)
    g = net.gradients(words, ids, wanted, on)

    def loss():
        p = toxicity.sigmoid(net.forward(net.inputs(words), ids)[0].astype(np.float64))
        return -np.mean(wanted * np.log(p) + (1 - wanted) * np.log(1 - p))

    for name, at in [("into", (3, 5)), ("over", (1, 2, 20)), ("look", (4,)), ("out", (9,)), ("level", (0,)), ("bias", (40,)), ("word", (words.row[1], 2))]:
        kept, step = net.weights[name][at], 1e-2
        net.weights[name][at] = kept + step
        up = loss()
        net.weights[name][at] = kept - step
        down = loss()
        net.weights[name][at] = kept
        assert abs((up - down) / (2 * step) - g[name][at]) < 2e-4, name


def test_one_class_gives_the_base_rate():
    net = toxicity.train([b"a b", b"c"], np.array([0, 0]))
    assert net.scores([b"a", b""]).max() < 0.01
    assert toxicity.train([], np.array([])).scores([b"a"]).shape == (1,)
