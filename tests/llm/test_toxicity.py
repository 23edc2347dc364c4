"""The toxicity network: gradients, whole texts, and held-out accuracy on made-up documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tripstack.llm import toxicity

DOCS = "doc_id long, text string, toxic string, score string"
RUDE = ["blarg", "snozz", "grubb"]  # made-up insults


def made_up(count, seed):
    rng = random.Random(seed)
    plain = [a + b + c for a in "bdfk" for b in "aeiou" for c in ("n", "st", "lm")]
    rows = []
    for i in range(count):
        words = rng.choices(plain, k=rng.randrange(5, 120))
        if toxic := i % 3 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(RUDE)
        rows.append((i, " ".join(words).capitalize() + ".", int(toxic)))
    return rows


@pytest.fixture(scope="module")
def network():
    rows = made_up(400, 1)
    return toxicity.fit(pa.array([t for _, t, _ in rows]), np.array([y for *_, y in rows]), steps=60)


def test_held_out_texts(network):
    rows = made_up(300, 2)
    found = network.scores(pa.array([t for _, t, _ in rows])) >= 0.5
    assert (found == np.array([y for *_, y in rows])).mean() > 0.97


def test_whole_texts_are_scored(network):
    clean = " ".join(t for _, t, y in made_up(300, 3) if not y)
    first, last, none, shouted = network.scores(pa.array([f"{RUDE[0]} {RUDE[1]} {clean}", f"{clean} {RUDE[0]} {RUDE[2]}", clean, f"{clean} {RUDE[0].upper()}!! {RUDE[1].upper()}!!"]))
    assert min(first, last, shouted) > 0.5 > none
    texts = [t for _, t, _ in made_up(50, 4)] + ["", None, "12 !?", "É é", "日本語"]
    alone = [network.scores(pa.array([t], pa.string()))[0] for t in texts]
    assert np.allclose(network.scores(pa.array(texts)), alone, atol=1e-5) and alone[50:53] == [0, 0, 0]


def test_windows_overlap_and_cover_every_word():
    for count in (1, 31, 32, 33, 56, 57, 500):
        inputs = toxicity.Inputs.of(pa.array(["x", "word " * count]), toxicity.Vocabulary.of(toxicity.lettered(pa.array(["x"]))))
        windows = inputs.windows[inputs.text == 1]
        assert sorted(set(windows[windows >= 0].tolist())) == list(range(1, count + 1))
        assert all(set(a[a >= 0]) & set(b) for a, b in zip(windows, windows[1:]))


def test_gradients_match_differences(network):
    texts, labels = pa.array(["Blarg ban best", "fon kist dalm bun", "snozz"]), np.array([1, 0, 0])
    known = {name: x.copy() for name, x in network.weights.items()}
    rng = np.random.default_rng(1)

    def loss():
        p = network.scores(texts)
        return -np.log(np.where(labels == 1, p, 1 - p)).mean()

    try:
        for name in known:  # small weights keep the differences within what single precision shows
            network.weights[name] = (known[name] * 0.3).astype(np.float32)
        found = network.gradients(texts, labels, 1.0)
        for name, gradient in found.items():
            towards = rng.normal(size=gradient.shape) * (np.abs(gradient) > 0)
            weights = network.weights[name]
            ends = []
            for sign in (1, -1):
                network.weights[name] = (weights + sign * 0.01 * towards).astype(np.float32)
                ends.append(loss())
            network.weights[name] = weights
            assert (ends[0] - ends[1]) / 0.02 == pytest.approx((gradient * towards).sum(), rel=0.05, abs=2e-4), name
    finally:
        network.weights = known


def test_training_and_scoring_tables(spark):
    rows = made_up(200, 5) + [(900, None, 1), (901, "", 0), (900, None, 1), (None, "blarg snozz grubb blarg", 0)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(3, None), (5000, 1)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.train(docs, labels))
    scores = found.collect()
    assert found.columns == ["doc_id", "score"] and len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    truth = {i: y for i, _, y in made_up(200, 5)}
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in scores if r.doc_id in truth]) > 0.95
    assert toxicity.train(docs, labels.where("toxic = 1")) is None and toxicity.train(docs.limit(0), labels) is None
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), None).collect() == []
