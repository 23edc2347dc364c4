"""Document fingerprints by winnowing.

Of every 17 consecutive hashes of 16 code points, the least is kept with its
position, the rightmost of equal ones.  Two texts that share 32 code points in a
row are certain to share a mark, and no passage under 16 code points can give one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack.llm.arrays import RangeHash, mix, slabs, window_minima

GRAM = 16
WINDOW = 17
#: Documents that are sorted together when neighbours are looked up.
RANGE_DOCS = 1024
#: Ranges at most; beyond them ranges grow. One row for each is broadcast, under 10 MB in all.
MOST_RANGES = 100_000


class Marks:
    """The marks of several texts: `row` (the text), `place` (code point) and `hash`."""

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        first = np.concatenate([[0], np.cumsum(sizes)])
        ranges = RangeHash(mix(codes.astype(np.uint64) + np.uint64(1)))
        grams = ranges.rolling(GRAM)
        chosen = window_minima(grams, WINDOW)
        inside = np.zeros(len(codes) + 1, dtype=np.int64)  # whether a whole window of one text starts here
        long = sizes >= GRAM + WINDOW - 1
        np.add.at(inside, first[:-1][long], 1)
        np.add.at(inside, first[1:][long] - (GRAM + WINDOW - 2), -1)
        places = np.unique(chosen[np.cumsum(inside)[: len(chosen)] > 0])
        hashes = grams[places]
        short = [(at, at + n) for at, n in zip(first[:-1][~long], sizes[~long]) if n]
        if short:  # all grams, or the text itself
            starts = np.concatenate([np.arange(at, max(at + 1, end - GRAM + 1)) for at, end in short])
            ends = np.concatenate([np.arange(min(end, at + GRAM), end + 1) for at, end in short])
            places = np.concatenate([places, starts])
            hashes = np.concatenate([hashes, ranges.of(starts, ends)])
            order = np.argsort(places)
            places, hashes = places[order], hashes[order]
        self.texts = len(texts)
        self.hash = hashes
        self.row = np.searchsorted(first, places, side="right") - 1
        self.place = places - first[self.row]
        self.bounds = np.searchsorted(self.row, np.arange(len(texts) + 1))

    def digests(self) -> list[str]:
        """A text's marks and their places as one short string."""
        joined = np.stack([self.hash, self.place.astype(np.uint64)], axis=1)
        return [hashlib.blake2b(joined[a:b].tobytes(), digest_size=16).hexdigest() for a, b in zip(self.bounds[:-1], self.bounds[1:])]

    def distinct(self, shift: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, hash) pairs as one number each, and their texts' counts; texts are renumbered by `shift`."""
        row = self.row + shift
        keys, at = np.unique(mix(self.hash ^ mix(row.astype(np.uint64) + np.uint64(1))), return_index=True)
        return keys, row[at]


def likeness(left: Marks, right: Marks, shift: int = 0) -> np.ndarray:
    """Shared marks over all marks of each text and its counterpart, which lies `shift` further on."""
    a, a_row = left.distinct()
    b, b_row = right.distinct(-shift)
    n = left.texts
    shared = np.bincount(a_row[np.isin(a, b)], minlength=n)
    total = np.bincount(a_row, minlength=n) + np.bincount(b_row[(b_row >= 0)], minlength=n)[:n] - shared
    return np.where(total == 0, 1.0, shared / np.maximum(total, 1))


def _mark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches, size=1 << 19):
        marks = Marks([x or "" for x in batch.column("text").to_pylist()])
        entries = pa.StructArray.from_arrays([pa.array(marks.hash.view(np.int64)), pa.array(marks.place)], ["hash", "place"])
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "marks": pa.ListArray.from_arrays(pa.array(marks.bounds, pa.int32()), entries)})


def winnow(docs: DataFrame) -> DataFrame:
    """`doc_id` and `marks`: hash and place of every mark of the whole text, in order of place.

    A text under 32 code points keeps the hashes of all its grams, one under 16 its own
    hash; an empty or null text has no marks.  Other
    columns are ignored, and repeated rows give a row each.
    """
    return docs.select("doc_id", "text").mapInArrow(_mark_rows, "doc_id long, marks array<struct<hash: long, place: long>>")


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order, and each range ends with the document after it, marked `edge`."""
    rest: list[tuple] = []
    for batch in slabs(batches, size=1 << 19):
        rows = rest + list(zip(batch.column("doc_id").to_pylist(), [x or "" for x in batch.column("text").to_pylist()], batch.column("edge").to_pylist()))
        rest = rows[-1:]
        if len(rows) < 2:
            continue
        texts = [x[1] for x in rows]
        cuts = [len(x) // 3 for x in texts]
        edited = [x[: len(x) - n] + y[:n] for x, y, n in zip(texts, texts[1:], cuts)]
        marks, after = Marks(texts), Marks(edited)
        found = pa.RecordBatch.from_pydict({
            "doc_id": pa.array([x[0] for x in rows[:-1]], pa.int64()),
            "n_chars": pa.array([len(x) for x in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in edited],
            "fingerprint": marks.digests()[:-1],
            "edited_fingerprint": after.digests(),
            "near_edited": likeness(marks, after)[:-1],
            "near_next": likeness(marks, marks, 1)[:-1],
            "n_marks": np.diff(marks.bounds)[:-1],
        })
        yield found.filter(pa.array([not x[2] for x in rows[:-1]]))


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How well each document's fingerprint survives an edit, and how it differs from a neighbour's.

    The edit replaces the last third of the text's code points by as many from the
    start of the next document, by descending `doc_id`; the first follows the last.

    Takes `doc_id` and `text`, ignoring other columns.  Returns per row `doc_id`,
    `n_chars`, `edited_sha256`, `fingerprint` and `edited_fingerprint` (digests of
    the marks and their places), `near_edited` and `near_next` (shared marks over
    all marks) and `n_marks`.

    Null counts as empty; two empty texts are alike.  A null `doc_id` comes last.
    Rows with one `doc_id` follow each other by text.  A single document is its
    own next one.  An empty table gives no rows.

    Texts move once: documents are sorted within ranges of ids, and each range also
    gets the one document that follows it.
    """
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("rank"))
    parts = min(MOST_RANGES, -(-max(1, docs.count()) // RANGE_DOCS))
    splits = sorted(set(docs.select("doc_id").approxQuantile("doc_id", [x / parts for x in range(1, parts)], 0.25 / parts))) if parts > 1 else []
    placed = rows.withColumn("part", F.lit(0.0))
    if splits:
        ranges = Bucketizer(splits=[-float("inf"), *splits, float("inf")], inputCol="position", outputCol="part")
        placed = ranges.transform(rows.withColumn("position", F.col("rank").cast("double"))).drop("position")

    order = Window.orderBy("part")
    tops = placed.groupBy("part").agg(F.max("rank").alias("top"))
    tops = tops.select("top", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("into"))
    edges = rows.join(F.broadcast(tops), rows["rank"] == tops["top"]).select("doc_id", "text", "rank", F.col("into").alias("part"), F.lit(True).alias("edge"))
    together = placed.withColumn("edge", F.lit(False)).select("doc_id", "text", "rank", "part", "edge").union(edges)
    ordered = together.repartition("part").sortWithinPartitions("part", "edge", F.desc("rank"), "text")
    return ordered.select("doc_id", "text", "edge").mapInArrow(
        _edit_rows,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, n_marks long",
    )
