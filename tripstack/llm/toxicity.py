"""Toxicity of texts, by a bidirectional gated recurrent network that is trained here on labelled documents.

Each word enters as the sum of its own vector, if it is frequent enough to have one,
and the vectors of its three-byte pieces, so that spellings never seen before still
say something.  Two recurrences read a window of words from either end, attention
weighs their states, and the weighted state gives the window's score.  A text is as
toxic as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.arrays import Words, slabs, text_buffer

#: Words in a window, and words from one window's start to the next.
WINDOW, STEP = 32, 24
#: Length of word vectors and of each recurrence's state.
INPUT, STATE = 12, 12
#: Bits that number the three-byte pieces.
PIECE_BITS = 15
#: Bits that number the places of known words.
WORD_BITS = 18
#: Documents of the training sample that a word must stand in to have its own vector.
LEAST_DOCUMENTS = 5
#: Windows scored together.
BLOCK = 2048

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
for _sign in range(128):
    if not chr(_sign).isalpha():
        _LOWER[_sign] = 32


def lettered(column: pa.Array) -> Words:
    """The words of a text column in lower case; all but letters separates them."""
    data, offsets = text_buffer(column)
    data = _LOWER[data]
    after = np.zeros(len(data), dtype=bool)
    after[1:] = data[:-1] == 0xC3  # the first byte of accented letters
    data[after & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)] += 32
    return Words(pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Vocabulary:
    """The words that have a vector of their own, by hash."""

    hashes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Vocabulary:
        text = np.repeat(np.arange(len(words.counts())), words.counts())
        order = np.lexsort((text, hashes := words.hashes()))
        hashes, text = hashes[order], text[order]
        fresh = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])] if len(hashes) else np.zeros(0, bool)
        known, count = np.unique(hashes[fresh], return_counts=True)
        known = known[count >= LEAST_DOCUMENTS]
        out = cls(np.zeros(1 << WORD_BITS, np.uint64), np.zeros(1 << WORD_BITS, np.int32))
        place = known >> np.uint64(64 - WORD_BITS)
        out.hashes[place], out.rows[place] = known, np.arange(1, len(known) + 1)
        return out

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each word's vector; 0 for unknown words."""
        place = hashes >> np.uint64(64 - WORD_BITS)
        return np.where(self.hashes[place] == hashes, self.rows[place], 0)


@dataclass
class Inputs:
    """What the network sees of a column: known words, pieces of all words, and the windows over them."""

    words: np.ndarray
    pieces: np.ndarray
    piece_word: np.ndarray
    piece_start: np.ndarray
    windows: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, vocabulary: Vocabulary) -> Inputs:
        words = lettered(column)
        sizes = words.ends - words.starts
        start = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(words.starts - start, sizes)
        middle = words.data[at].astype(np.uint32)
        left, right = np.empty_like(middle), np.empty_like(middle)
        left[1:], right[:-1] = middle[:-1], middle[1:]
        left[start] = right[start + sizes - 1] = 32
        pieces = (left * np.uint32(0x9E3779B1) + middle * np.uint32(0x85EBCA6B) ^ right * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - PIECE_BITS)

        counts = words.counts()
        number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)), 0)
        text = np.repeat(np.arange(len(counts)), number)
        step = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
        places = (words.first[:-1][text] + step * STEP)[:, None] + np.arange(WINDOW)
        windows = np.where(places < words.first[1:][text][:, None], places, -1)  # -1: past the text's end
        return cls(vocabulary.find(words.hashes()), pieces, np.repeat(np.arange(len(sizes)), sizes), start, windows, text)


class Network:
    """Word and piece vectors, a recurrence from either end, attention, and a logistic score."""

    def __init__(self, vocabulary: Vocabulary, rng: np.random.Generator):
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.vocabulary = vocabulary
        self.weights = {
            "words": draw(0.1, int(vocabulary.rows.max()) + 1, INPUT), "pieces": draw(0.1, 1 << PIECE_BITS, INPUT),
            "enter": draw(0.3, 2, INPUT, 3 * STATE), "keep": draw(0.3, 2, STATE, 3 * STATE), "bias": np.zeros((2, 1, 3 * STATE), np.float32),
            "look": draw(0.3, 2 * STATE), "score": draw(0.3, 2 * STATE), "level": np.zeros(1, np.float32),
        }
        self.weights["words"][0] = 0

    def _entered(self, inputs: Inputs) -> tuple[np.ndarray, np.ndarray]:
        """Word inputs, and what the gates of both recurrences get from them; the last row is for missing words."""
        w = self.weights
        x = np.zeros((len(inputs.words) + 1, INPUT), np.float32)
        if len(inputs.words):
            x[:-1] = w["words"][inputs.words] + np.add.reduceat(w["pieces"][inputs.pieces], inputs.piece_start)
        return x, x @ w["enter"] + w["bias"]

    def _states(self, gates: np.ndarray, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both recurrences at every word: windows, words, both states."""
        keep = self.weights["keep"]
        h = np.zeros((2, len(windows), STATE), np.float32)
        out = np.empty((len(windows), WINDOW, 2 * STATE), np.float32)
        for t in range(WINDOW):
            given = np.stack([gates[0, windows[:, t]], gates[1, windows[:, WINDOW - 1 - t]]])
            kept = h @ keep
            both = _sigmoid(given[..., : 2 * STATE] + kept[..., : 2 * STATE])
            stay, reset = both[..., :STATE], both[..., STATE:]
            fresh = 2 * _sigmoid(2 * (given[..., 2 * STATE :] + reset * kept[..., 2 * STATE :])) - 1
            if trace is not None:
                trace.append((h, stay, reset, fresh, kept[..., 2 * STATE :]))
            h = fresh + stay * (h - fresh)
            out[:, t, :STATE], out[:, WINDOW - 1 - t, STATE:] = h
        return out

    def _attention(self, states: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights of the words, the weighted state, and the windows' scores before the logistic function."""
        w = self.weights
        looked = np.where(windows >= 0, states @ w["look"], -1e9)
        weight = np.exp(looked - looked.max(axis=1, keepdims=True))
        weight = (weight / weight.sum(axis=1, keepdims=True)).astype(np.float32)
        pooled = np.einsum("bt,bts->bs", weight, states)
        return weight, pooled, pooled @ w["score"] + w["level"]

    def scores(self, column: pa.Array) -> np.ndarray:
        """For each text the score of its most toxic window, from 0 to 1; 0 without words."""
        inputs = Inputs.of(column, self.vocabulary)
        _, gates = self._entered(inputs)
        out = np.full(len(column), -np.inf)
        for at in range(0, len(inputs.windows), BLOCK):
            windows = inputs.windows[at : at + BLOCK]
            np.maximum.at(out, inputs.text[at : at + BLOCK], self._attention(self._states(gates, windows), windows)[2])
        return np.where(np.isinf(out), 0.0, _sigmoid(out))

    def gradients(self, column: pa.Array, labels: np.ndarray, sharpness: float) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of whole texts.

        A text's score is a weighted mean over its windows; the greater `sharpness`, the
        more the highest window counts.
        """
        w, inputs = self.weights, Inputs.of(column, self.vocabulary)
        windows, text = inputs.windows, inputs.text
        x, gates = self._entered(inputs)
        states = self._states(gates, windows, trace := [])
        weight, pooled, score = self._attention(states, windows)

        highest = np.full(len(labels), -np.inf)
        np.maximum.at(highest, text, score)
        share = np.exp(sharpness * (score - highest[text]))
        share /= np.bincount(text, share, len(labels))[text]
        whole = np.bincount(text, share * score, len(labels))
        error = ((_sigmoid(whole) - labels) / len(labels))[text] * share
        error = error.astype(np.float32)[:, None]

        out = {"level": error.sum(axis=0), "score": (error * pooled).sum(axis=0)}
        back = error * w["score"]
        looked = np.einsum("bts,bs->bt", states, back)
        looked = weight * (looked - (weight * looked).sum(axis=1, keepdims=True))
        out["look"] = np.einsum("bt,bts->s", looked, states)
        states = weight[:, :, None] * back[:, None] + looked[:, :, None] * w["look"]

        entered, kept = np.zeros_like(gates), np.zeros_like(w["keep"])
        h_back = np.zeros((2, len(windows), STATE), np.float32)
        for t in reversed(range(WINDOW)):
            h, stay, reset, fresh, held = trace[t]
            h_back = h_back + np.stack([states[:, t, :STATE], states[:, WINDOW - 1 - t, STATE:]])
            d_fresh = h_back * (1 - stay) * (1 - fresh**2)
            d_gates = np.concatenate([h_back * (h - fresh) * stay * (1 - stay), d_fresh * held * reset * (1 - reset), d_fresh], axis=2)
            for side, place in enumerate((t, WINDOW - 1 - t)):
                np.add.at(entered[side], windows[:, place], d_gates[side])
            d_gates[..., 2 * STATE :] *= reset
            kept += h.transpose(0, 2, 1) @ d_gates
            h_back = h_back * stay + d_gates @ w["keep"].transpose(0, 2, 1)
        out |= {"keep": kept, "bias": entered.sum(axis=1, keepdims=True), "enter": x.T @ entered}
        x_back = (entered @ w["enter"].transpose(0, 2, 1)).sum(axis=0)
        out |= {"words": np.zeros_like(w["words"]), "pieces": np.zeros_like(w["pieces"])}
        np.add.at(out["words"], inputs.words, x_back[:-1])
        out["words"][0] = 0
        np.add.at(out["pieces"], inputs.pieces, x_back[inputs.piece_word])
        return out


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 200, batch: int = 64, seed: int = 5) -> Network:
    """Train on whole texts by Adam, in `steps` batches; the highest windows count more and more."""
    rng = np.random.default_rng(seed)
    network = Network(Vocabulary.of(lettered(texts)), rng)
    mean = {name: np.zeros_like(x) for name, x in network.weights.items()}
    square = {name: np.zeros_like(x) for name, x in network.weights.items()}
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for step in range(steps):
        rows, done = order[step * batch : (step + 1) * batch], step / steps
        for name, gradient in network.gradients(texts.take(pa.array(rows)), labels[rows], 0.5 + 3 * done).items():
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.001 * (gradient**2 - square[name])
            change = mean[name] / (1 - 0.9 ** (step + 1)) / (np.sqrt(square[name] / (1 - 0.999 ** (step + 1))) + 1e-8)
            network.weights[name] -= (0.01 * (1 - done) * change).astype(np.float32)
    return network


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = 1000, longest: int = 4000) -> Network | None:
    """Train on documents with `doc_id` and `text`, and their labels `doc_id` and `toxic` (0 or 1).

    About `docs_per_label` documents of either label, chosen by a hash of their `doc_id`
    among those of at most `longest` bytes, go whole to the driver.  None if one of the
    labels has no document with a word.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("toxic"))
    short = docs.where(F.octet_length("text") <= longest).select("doc_id", "text")
    counts = {x["toxic"]: x["count"] for x in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    chance = F.pmod(F.xxhash64(F.lit("toxicity"), "_labelled"), F.lit(1 << 20)) / float(1 << 20)
    quota = F.when(F.col("toxic") == 1, docs_per_label / counts[1]).otherwise(docs_per_label / counts[0])
    sample = F.broadcast(known.where(chance < quota))  # bounded by docs_per_label
    rows = short.join(sample, F.col("doc_id") == F.col("_labelled")).select("doc_id", "text", "toxic").orderBy("doc_id", "text", "toxic").toArrow()
    texts, targets = rows.column("text").combine_chunks(), np.asarray(rows.column("toxic"))
    worded = lettered(texts).counts() > 0 if len(texts) else np.zeros(0, bool)
    if len(set(targets[worded].tolist())) < 2:
        return None
    return fit(texts.filter(pa.array(worded)), targets[worded])


def _score_rows(batches: Iterator[pa.RecordBatch], network: Network | None) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches, size=1 << 18):
        scores = network.scores(batch.column("text")) if network else np.zeros(len(batch))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """`doc_id` and `score`, from 0 to 1, of every whole text, judged by its text alone.

    All windows of a text are scored, and each shares words with the next.  Takes
    `doc_id` and `text`, ignoring other columns.  A text that is null or has no letter
    scores 0, and so does every text if there is no network.  Repeated rows score alike.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(partial(_score_rows, network=network), f"doc_id {kind}, score double")
