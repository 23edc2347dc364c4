"""Removal of word passages that an earlier document already holds.

Seed and extend.  Every document is winnowed: of each 43 consecutive hashes of
eight words the least is an anchor, so two documents that share 50 words in a
row always share an anchor inside them.  Documents are joined on their anchors
(the seeds), and only shared seeds go on.  A seed is first extended both ways as
far as it is the anchor of its surroundings: where all holders of a seed agree on
that stretch, or hold equal stretches, the stretch repeats as a whole.  Where they
differ, one holder of each distinct stretch is compared window by window.  The
union of the repeated windows is the maximal repeat.

No step pairs the holders of a passage with each other: each is only compared
with the least `doc_id` that holds the same words, which an aggregation finds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.arrays import SPACE, RangeHash, Words, slabs, window_minima
from tripstack.llm.storage import stored

SEED_WORDS = 8


class _Seeds:
    """The anchors of a batch of texts, each with the run of windows that it stands for."""

    def __init__(self, words: Words, window: int):
        hashes = words.hashes()
        self.ranges = RangeHash(hashes)
        seeds = self.ranges.rolling(SEED_WORDS)
        chosen = window_minima(seeds, window - SEED_WORDS + 1)
        fits = np.zeros(len(hashes) + 1, dtype=np.int64)  # whether a whole window of the same text starts here
        long = words.counts() >= window
        np.add.at(fits, words.first[:-1][long], 1)
        np.add.at(fits, words.first[1:][long] - window + 1, -1)
        at = np.flatnonzero(np.cumsum(fits)[: len(chosen)])
        chosen = chosen[at]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)
        self.starts = at[new]
        self.windows = np.diff(np.append(np.flatnonzero(new), len(at)))
        self.anchors = seeds[chosen[new]]
        self.row = np.searchsorted(words.first, self.starts, side="right") - 1
        self.place = self.starts - words.first[self.row]


def _seed_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        found = _Seeds(Words(batch.column("text")), window)
        stretch = found.ranges.of(found.starts, found.starts + found.windows + window - 1)
        yield pa.RecordBatch.from_pydict({
            "anchor": found.anchors.view(np.int64),
            "stretch": stretch.view(np.int64),
            "doc_id": batch.column("doc_id").take(pa.array(found.row)),
            "place": found.place.astype(np.int32),
            "windows": found.windows.astype(np.int32),
        })


def _window_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every single window of the stretches that start at `places`."""
    for batch in slabs(batches):
        wanted = batch.column("places")
        batch = batch.filter(wanted.is_valid())
        if not len(batch):
            continue
        wanted = batch.column("places")
        row = np.repeat(np.arange(len(batch)), np.asarray(wanted.value_lengths()))
        keys = (row << 32) | np.asarray(wanted.flatten())
        found = _Seeds(Words(batch.column("text")), window)
        open_ = np.isin((found.row << 32) | found.place, keys)
        windows = found.windows[open_]
        step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = np.repeat(found.starts[open_], windows) + step
        yield pa.RecordBatch.from_pydict({
            "anchor": np.repeat(found.anchors[open_], windows).view(np.int64),
            "stretch": found.ranges.of(starts, starts + window).view(np.int64),
            "doc_id": batch.column("doc_id").take(pa.array(np.repeat(found.row[open_], windows))),
            "place": (np.repeat(found.place[open_], windows) + step).astype(np.int32),
            "windows": np.ones(len(starts), dtype=np.int32),
        })


_SEED_SCHEMA = "anchor long, stretch long, doc_id long, place int, windows int"


def _against_first(rows: DataFrame, keys: list[str], firsts: DataFrame) -> DataFrame:
    """Join rows with an aggregate of the same keys.

    The keys are compared by their complements: the aggregate is then exchanged
    anew, and adaptive execution can split a key that very many rows hold.
    """
    turned = firsts.select(*[F.bitwise_not(k).alias(f"_{k}") for k in keys], *[c for c in firsts.columns if c not in keys])
    return rows.join(turned, [F.bitwise_not(rows[k]) == turned[f"_{k}"] for k in keys]).drop(*[f"_{k}" for k in keys])


def repeated_ranges(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document, the word ranges that a document with a smaller `doc_id` holds too.

    Takes `doc_id` and `text`; returns `doc_id` and `ranges`, an array of
    `start * 2^32 + stop` with word positions, the stop excluded.  Ranges can
    overlap; their union is the repeat.  Documents without a repeat have no row.
    """
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    seeds = named.mapInArrow(partial(_seed_rows, window=window), _SEED_SCHEMA)
    shared = seeds.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
        (F.min("stretch") != F.max("stretch")).alias("differ"),
    ).where("first < last").drop("last")
    held = _against_first(seeds, ["anchor"], shared).transform(stored)

    alike = held.where("not differ and doc_id > first")
    differ = held.where("differ").drop("first", "differ")
    firsts = differ.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first"))
    compared = _against_first(differ, ["anchor", "stretch"], firsts)
    places = compared.where("doc_id = first").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    windows = texts.join(places, "doc_id", "left").mapInArrow(partial(_window_rows, window=window), _SEED_SCHEMA)
    repeated = windows.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    single = _against_first(windows, ["anchor", "stretch"], repeated).where("doc_id > first")

    span = F.expr(f"shiftleft(cast(place as long), 32) + place + windows + {window - 1}").alias("span")
    spans = alike.select("doc_id", span).union(compared.where("doc_id > first").select("doc_id", span)).union(single.select("doc_id", span))
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("ranges"))


def _kept_rows(batches: Iterator[pa.RecordBatch], digest: bool) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        words = Words(batch.column("text"))
        ranges = batch.column("ranges")
        row = np.repeat(np.arange(len(batch)), np.asarray(ranges.value_lengths().fill_null(0)))
        spans = np.asarray(ranges.flatten()).astype(np.int64)
        counts = words.counts()
        low = words.first[row]
        change = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(change, low + np.minimum(spans >> 32, counts[row]), 1)
        np.add.at(change, low + np.minimum(spans & 0xFFFFFFFF, counts[row]), -1)
        keep = np.cumsum(change)[:-1] == 0

        # Keep the bytes of kept words, each with the byte after it, which becomes a space.
        data = np.append(words.data, np.uint8(32))
        edge = np.zeros(len(data) + 1, dtype=np.int8)
        last = np.zeros(len(data), dtype=bool)  # where a text ends, and a word may without white space
        last[words.offsets] = True
        edge[words.starts[keep]] += 1
        edge[words.ends[keep] + ~last[words.ends[keep]]] -= 1
        held = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
        out = np.where(SPACE[data], np.uint8(32), data)[held].tobytes()
        ends = np.concatenate([[0], np.cumsum(held)])[words.offsets]
        kept = [out[a:b].removesuffix(b" ") for a, b in zip(ends[:-1], ends[1:])]
        removed = counts - np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_words": counts.astype(np.int64),
            "n_removed": removed.astype(np.int64),
            "kept": pa.array([hashlib.sha256(x).hexdigest() for x in kept] if digest else [x.decode() for x in kept], pa.string()),
        })


def remove_repeats(docs: DataFrame, window: int = 50, digest: bool = False) -> DataFrame:
    """Every document without the words that repeat an earlier document's passage.

    A word goes if it lies in `window` consecutive words that also stand in a
    document with a smaller `doc_id`.  Repeats are judged on the input, so
    removing one never hides another, and the first holder keeps its words.

    Takes `doc_id` and `text`, ignoring other columns; returns per input row
    `doc_id`, `n_words`, `n_removed` and `kept`: the kept words joined by single
    spaces, or with `digest` the SHA-256 of that text in hexadecimal.

    A null or empty text has no words.  A row with a null `doc_id` keeps all its
    words and takes none from others.  Equal rows do not remove each other's
    words; `doc_id` is taken to name one text.  An empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    joined = texts.join(repeated_ranges(docs, window), "doc_id", "left")
    return joined.mapInArrow(partial(_kept_rows, digest=digest), "doc_id long, n_words long, n_removed long, kept string")
