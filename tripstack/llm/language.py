"""Language identification with a small byte convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.arrays import slabs, text_buffer

WINDOW = 256
EMBEDDING = 8
#: Filters of each width, in bytes.
FILTERS = {2: 8, 3: 8, 4: 8}
UNKNOWN = "und"
_WIDEST = max(FILTERS)


@dataclass
class ByteNetwork:
    """Byte embedding, convolutions of several widths, maximum over the window, softmax."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    @classmethod
    def initial(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        count = sum(FILTERS.values())
        draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        filters = draw(_WIDEST * EMBEDDING, count) * np.float32(0.3) * cls.reach()
        return cls(languages, draw(256, EMBEDDING) * np.float32(0.5), filters, np.zeros(count, np.float32), draw(count, len(languages)) * np.float32(0.2), np.zeros(len(languages), np.float32))

    @staticmethod
    def reach() -> np.ndarray:
        """1 where a filter has a weight: a narrow filter sees only the first bytes."""
        widths = np.repeat(list(FILTERS), list(FILTERS.values()))
        return (np.arange(_WIDEST)[:, None] < widths).repeat(EMBEDDING, axis=0).astype(np.float32)

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        seen = self.embedding[windows].reshape(len(windows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(seen, _WIDEST * EMBEDDING, axis=1)[:, ::EMBEDDING]
        return np.ascontiguousarray(patches)

    def _scores(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled + self.bias, 0) @ self.dense + self.offset
        grown = np.exp(logits - logits.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A row of language probabilities for each window of bytes."""
        out = np.empty((len(windows), len(self.languages)), dtype=np.float32)
        for at in range(0, len(windows), 64):
            patches = self._patches(windows[at : at + 64])
            out[at : at + 64] = self._scores((patches @ self.filters).max(axis=1))
        return out

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of `weights`."""
        patches = self._patches(windows)
        found = patches @ self.filters
        best = found.argmax(axis=1)
        pooled = np.take_along_axis(found, best[:, None], axis=1)[:, 0] + self.bias
        active = np.maximum(pooled, 0)
        error = self._scores(pooled - self.bias)
        error[np.arange(len(targets)), targets] -= 1
        error /= len(targets)
        back = (error @ self.dense.T) * (pooled > 0)
        chosen = patches[np.arange(len(windows))[:, None], best]
        filters = np.einsum("nf,nfk->kf", back, chosen) * self.reach()
        spread = (back[:, :, None] * self.filters.T).reshape(-1, EMBEDDING)
        bytes_ = windows[np.arange(len(windows))[:, None, None], best[:, :, None] + np.arange(_WIDEST)].ravel()
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, bytes_, spread)
        return [embedding, filters, back.sum(axis=0), active.T @ error, error.sum(axis=0)]

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.dense, self.offset]


def fit(windows: np.ndarray, targets: np.ndarray, languages: list[str], epochs: int = 12, seed: int = 5) -> ByteNetwork:
    """Train on windows of bytes by Adam, in batches of 64."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.initial(languages, rng)
    mean, square = [np.zeros_like(x) for x in network.weights()], [np.zeros_like(x) for x in network.weights()]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        rate = 0.01 * (1 - epoch / epochs)
        for at in range(0, len(order), 64):
            step += 1
            rows = order[at : at + 64]
            for weight, gradient, m, s in zip(network.weights(), network.gradients(windows[rows], targets[rows]), mean, square):
                m += 0.1 * (gradient - m)
                s += 0.001 * (gradient**2 - s)
                weight -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return network


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows of bytes that cover them whole: windows, their texts, their lengths.

    A text's last window is filled with zero bytes.
    """
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.minimum(WINDOW, sizes[row] - step * WINDOW)
    at = (offsets[row] + step * WINDOW)[:, None] + np.arange(WINDOW)
    windows = np.where(np.arange(WINDOW) < lengths[:, None], data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else 0, 0).astype(np.uint8)
    return windows, row, lengths


def train(labelled: DataFrame, docs_per_language: int = 400, windows_per_doc: int = 3) -> ByteNetwork | None:
    """Train on documents with `text` and `lang`, of which a bounded sample is drawn.

    About `docs_per_language` documents of each language are chosen by a hash of
    their `doc_id`, and of each up to `windows_per_doc` windows go to the driver.
    None if no labelled document has a letter.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {x["lang"]: x["count"] for x in labelled.where("lang is not null").groupBy("lang").count().collect()}
    chance = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    quota = F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in (pair[0], docs_per_language / pair[1])]), F.col("lang")) if counts else F.lit(0.0)
    starts = [F.floor(F.length("text") * part / windows_per_doc).cast("int") + 1 for part in range(windows_per_doc)]
    pieces = F.array_distinct(F.array(*[F.substring("text", at, F.lit(WINDOW)) for at in starts]))
    rows = usable.where(chance < quota).select("lang", F.explode(pieces).alias("piece"), "doc_id").orderBy("doc_id", "piece").collect()
    if not rows:
        return None
    languages = sorted({x["lang"] for x in rows})
    windows = np.zeros((len(rows), WINDOW), dtype=np.uint8)
    for number, x in enumerate(rows):  # every fourth window is short, as the ends of texts are
        held = x["piece"].encode()[: WINDOW if number % 4 else 16 + number % (WINDOW - 16)]
        windows[number, : len(held)] = np.frombuffer(held, np.uint8)
    return fit(windows, np.array([languages.index(x["lang"]) for x in rows]), languages)


def _language_rows(batches: Iterator[pa.RecordBatch], network: ByteNetwork | None) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches, size=1 << 18):
        known = np.asarray(batch.column("lettered"))
        best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
        if network:
            windows, row, lengths = text_windows(*text_buffer(batch.column("text")))
            weighed = np.zeros((len(batch), len(network.languages)))
            np.add.at(weighed, row, network.probabilities(windows) * lengths[:, None])
            weighed /= np.maximum(weighed.sum(axis=1, keepdims=True), 1e-9)
            best, score = weighed.argmax(axis=1), weighed.max(axis=1)
        names = network.languages if network else [UNKNOWN]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "lang_pred": [names[x] if ok and network else UNKNOWN for x, ok in zip(best, known)],
            "score": np.where(known, np.clip(score, 0, 1), 0.0),
        })


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The language of every whole text, judged by its text alone.

    The text is cut into windows of 256 bytes; the network's probabilities are
    averaged over them by length.  Takes `doc_id` and `text`, ignoring other columns;
    returns per row `doc_id`, `lang_pred` and `score`, the probability of that language.

    A null text, or one without a letter, is `und` with score 0, and so is every
    text if there is no network.  Repeated rows are judged alike.
    """
    marked = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return marked.mapInArrow(partial(_language_rows, network=network), "doc_id long, lang_pred string, score double")


def certainty(texts: pa.Array, network: ByteNetwork) -> np.ndarray:
    """How sure the network is of each text's windows, each of its own language: the mean by length."""
    windows, row, lengths = text_windows(*text_buffer(texts))
    best = network.probabilities(windows).max(axis=1)
    return np.bincount(row, best * lengths, len(texts)) / np.maximum(np.bincount(row, lengths, len(texts)), 1)


def _recognised_rows(batches: Iterator[pa.RecordBatch], network: ByteNetwork, least: float) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches, size=1 << 18):
        sizes = np.diff(text_buffer(batch.column("text"))[1])
        yield batch.filter(pa.array((sizes < 2 * WINDOW) | (certainty(batch.column("text"), network) >= least)))


def recognised(docs: DataFrame, network: ByteNetwork | None, least: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text is in recognisable languages.

    Texts that are null or without a letter are dropped, and so are those of two windows
    or more of which the network is on average less sure than `least`.  Each window counts
    with its own best language, so a text may have several.  Shorter texts say too little
    to be dropped by.  If there is no network, every text with a letter is kept.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if network is None:
        return lettered
    return lettered.mapInArrow(partial(_recognised_rows, network=network, least=least), docs.schema)
