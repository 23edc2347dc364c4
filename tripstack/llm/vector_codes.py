"""Compression of vectors: each is cut into parts, and each part becomes the number of a codebook entry.

A part's nearest entry is found by Orchard search.  Every entry has a list of all
others, nearest first.  The search goes down the list of the best entry so far, and
on finding a better one goes on in that one's list.  It ends where the list is
farther than twice the best distance: by the triangle inequality nothing beyond can
be nearer.  Components are whole numbers, so results do not depend on the order of
additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.storage import stored

#: Whole-number components are kept within this bound, so that no squared distance overflows.
LARGEST = 1 << 26
#: Entries of a neighbour list that are looked at in one step.
STRIDE = 16
#: Vectors searched together.
SLAB = 1024
_FAR = np.iinfo(np.int64).max


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


class NeighbourLists:
    """Orchard search over the entries of one codebook."""

    def __init__(self, entries: np.ndarray):
        n = len(entries)
        gaps = np.stack([_squared(entries, x) for x in entries])
        order = np.argsort(gaps, axis=1, kind="stable")
        self.entries = entries
        self.order = np.zeros((n, n + STRIDE), dtype=np.int64)
        self.order[:, :n] = order
        self.gaps = np.full((n, n + STRIDE), _FAR)
        self.gaps[:, :n] = np.take_along_axis(gaps, order, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every point, its nearest entry (the lowest number of equally near ones) and the squared distance."""
        best, distance = np.zeros(len(points), np.int64), _squared(points, self.entries[0])
        place = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self.entries)), dtype=bool)
        visited[:, 0] = True
        left = np.arange(len(points))
        while len(left):
            span = place[left, None] + np.arange(STRIDE)
            near, gap = self.order[best[left, None], span], self.gaps[best[left, None], span]
            within = gap <= 4 * distance[left, None]  # squared, so twice the distance
            row, column = np.nonzero(within & ~visited[left[:, None], near])
            point, entry = left[row], near[row, column]
            visited[point, entry] = True
            found = np.full(near.shape, _FAR)
            found[row, column] = _squared(points[point], self.entries[entry])
            least = found.min(axis=1)
            number = np.where(found == least[:, None], near, _FAR).min(axis=1)
            better = (least < distance[left]) | ((least == distance[left]) & (number < best[left]))
            moved = left[better]
            best[moved], distance[moved], place[moved] = number[better], least[better], 0
            stay = left[~better & within[:, -1]]
            place[stay] += STRIDE
            left = np.concatenate([moved, stay])
        return best, distance


@dataclass
class Codebooks:
    """The entries of every part, as whole numbers: an array of parts, entries and components."""

    entries: np.ndarray
    scale: int

    def checksum(self) -> str:
        """SHA-256 of all components in order, written in decimal and joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _finite(vector: Column) -> Column:
    return vector.isNotNull() & ~F.exists(vector.cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _whole(column: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers, cut into parts; zeros fill the last part up."""
    values = np.asarray(column.flatten().cast(pa.float64())).reshape(len(column), -1)
    out = np.zeros((len(column), parts * width), dtype=np.int64)
    out[:, : values.shape[1]] = np.clip(np.floor(values * scale), -LARGEST, LARGEST)
    return out.reshape(len(column), parts, width)


def _sum_rows(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """Per part and entry, the sums of the components assigned to it and their number, over the whole task."""
    parts, size, width = books.entries.shape
    lists = [NeighbourLists(x) for x in books.entries]
    sums = np.zeros((parts, size, width + 1), dtype=np.int64)
    for batch in batches:
        for at in range(0, len(batch), SLAB):
            points = _whole(batch.column("embedding").slice(at, SLAB), parts, width, books.scale)
            for part, search in enumerate(lists):
                entry, _ = search.nearest(points[:, part])
                np.add.at(sums[part], entry, np.pad(points[:, part], ((0, 0), (0, 1)), constant_values=1))
    used = np.flatnonzero(sums[:, :, -1].repeat(width + 1))
    yield pa.RecordBatch.from_pydict({"place": used, "total": sums.ravel()[used]})


def _code_rows(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    parts, _, width = books.entries.shape
    lists = [NeighbourLists(x) for x in books.entries]
    digits = max(2, len(f"{len(books.entries[0]) - 1:x}"))
    for batch in batches:
        for at in range(0, len(batch), SLAB):
            held = batch.slice(at, SLAB)
            points = _whole(held.column("embedding"), parts, width, books.scale)
            found = [search.nearest(points[:, part]) for part, search in enumerate(lists)]
            codes = ["".join(f"{x:0{digits}x}" for x in row) for row in np.stack([x for x, _ in found], axis=1).tolist()]
            yield pa.RecordBatch.from_arrays(
                [held.column("vec_id"), held.column("label"), pa.array(codes, pa.string()), pa.array(sum(x for _, x in found))], ["vec_id", "label", "code", "error"]
            )


def usable(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `label` and `embedding` of the rows that can be compressed.

    Left out are vectors that are null or hold null or non-finite components, and those
    of another length than most.
    """
    rows = vectors.select("vec_id", "label", "embedding").where(_finite(F.col("embedding")))
    length = rows.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    return rows.where(F.size("embedding") == F.lit(length))


def train(rows: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks | None:
    """Codebooks for `usable` rows, whose components are multiplied by `scale` and rounded down.

    They start as the vectors with the `size` least `vec_id` and are then moved `rounds`
    times to the mean, rounded down, of the parts nearest to them; an entry without any
    stays.  Every round covers all rows; only sums per entry reach the driver.  None if
    there are no rows.
    """
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(size).select("embedding").toArrow().column(0).combine_chunks()
    if not len(first):
        return None
    width = max(1, -(-len(first[0]) // parts))
    books = Codebooks(np.ascontiguousarray(_whole(first, parts, width, scale).swapaxes(0, 1)), scale)
    for _ in range(rounds):
        sums = rows.select("embedding").mapInArrow(partial(_sum_rows, books=books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((parts, books.entries.shape[1], width + 1), dtype=np.int64)
        totals.ravel()[np.asarray(sums.column("place"))] = np.asarray(sums.column("total"))
        count = totals[:, :, -1:]
        books = Codebooks(np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books.entries), scale)
    return books


def encode(rows: DataFrame, books: Codebooks) -> DataFrame:
    """Per `usable` row its `vec_id`, `label`, `code` (two hex digits for each part) and `error`, the squared distance to what the code stands for."""
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(partial(_code_rows, books=books), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of all usable vectors, with the error of each and of its whole label.

    Takes `vec_id`, `embedding` and `label`, ignoring other columns.  Returns `vec_id`,
    `code`, `error`, `label_error` (summed over equal labels, nulls together) and
    `codebooks_sha256`.  Components beyond 65,536 count as that.  Repeated rows are coded
    alike; an empty table gives no rows.
    """
    rows = usable(vectors)
    books = train(rows, parts, size, rounds)
    if books is None:
        return rows.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    coded = encode(rows, books).transform(stored)
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    out = coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return out.select("vec_id", "code", "error", "label_error", F.lit(books.checksum()).alias("codebooks_sha256"))
