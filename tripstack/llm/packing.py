"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.arrays import slabs
from tripstack.llm.encoding import text_encoder

#: Bytes of text whose pieces are packed together, over a thousand sequences of 2048 tokens; each group wastes about one.
GROUP_BYTES = 10 << 20
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _piece_rows(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(tokenizer)
    for batch in slabs(batches, size=4 << 20):
        ids, bounds = encoder.encode(batch.column("text"))
        ids = np.insert(ids, bounds[1:], end).astype("<u4", copy=False)
        bounds = bounds + np.arange(len(bounds))
        total = np.diff(bounds)
        pieces = -(-total // capacity)
        row = np.repeat(np.arange(len(batch)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        # The first piece takes what full ones leave over.
        first = (total - (pieces - 1) * capacity)[row]
        start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
        length = np.where(piece == 0, first, capacity)
        low = bounds[row] + start
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").take(pa.array(row)), "piece": piece.astype(np.int32), "start": start, "length": length,
            "ids_crc32": np.fromiter((zlib.crc32(ids[a:b]) for a, b in zip(low.tolist(), (low + length).tolist())), np.int64, len(row)),
        })


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Every document's tokens, closed by `end`, as pieces of at most `capacity` tokens.

    Only longer documents are cut; all their pieces but the first are full.
    `start` counts the document's tokens before the piece, and `ids_crc32` is the
    checksum of its ids as little-endian 32-bit numbers.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_piece_rows, tokenizer=tokenizer, capacity=capacity, end=end), PIECE_SCHEMA)


class _Lengths:
    """Unpacked pieces by length; a bit per length tells where some are left."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(lengths, kind="stable")
        values, at = np.unique(lengths[order], return_index=True)
        self.left = {int(v): x.tolist() for v, x in zip(values, np.split(order, at[1:]))}
        self.bits = sum(1 << v for v in self.left)

    def largest(self, limit: int) -> int:
        """The largest length left up to `limit`, or -1."""
        return (self.bits & ((2 << limit) - 1)).bit_length() - 1 if limit > 0 else -1

    def take(self, length: int) -> int:
        found = self.left[length].pop()
        if not self.left[length]:
            self.bits ^= 1 << length
        return found

    def put(self, length: int, number: int) -> None:
        self.left[length].append(number)
        self.bits |= 1 << length

    def best_two(self, room: int, over: int) -> tuple[int, int] | None:
        """The two lengths left with the largest sum up to `room`, if it is above `over`."""
        best, a = None, self.largest(room - 1)
        while 2 * a > over:
            b = self.largest(min(a, room - a))
            if b == a and len(self.left[a]) < 2:
                b = self.largest(a - 1)
            if b > 0 and a + b > over:
                best, over = (a, b), a + b
                if over == room:
                    break
            a = self.largest(a - 1)
        return best


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of every piece.

    A bin takes the largest piece left and then, again and again, the largest that
    still fits.  When none does, its smallest piece is replaced by two unpacked
    ones if they fill the room of that piece and the gap more tightly.
    """
    rest = _Lengths(lengths)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number = 0
    while rest.bits:
        held, gap = [], capacity
        while (found := rest.largest(gap)) > 0:
            held.append((found, rest.take(found)))
            gap -= found
        while gap and len(held) > 1 and (two := rest.best_two(gap + held[-1][0], held[-1][0])):
            small, piece = held.pop()
            held += [(x, rest.take(x)) for x in two]
            rest.put(small, piece)
            held.sort(reverse=True)
            gap += small - sum(two)
        place = 0
        for length, piece in held:
            bins[piece], offsets[piece] = number, place
            place += length
        number += 1
    return bins, offsets


def _pack_group(bucket: int, table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
    bins, offsets = best_two_fit(np.asarray(table.column("length")), capacity)
    return table.drop_columns(["bucket"]).append_column("sequence_id", pa.array((bucket << 40) + bins)).append_column("offset", pa.array(offsets))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """All documents packed into few sequences of at most `capacity` tokens, by best-two-fit.

    Documents are dealt by a hash into groups of about `GROUP_BYTES` of text, however
    short they are, and each group is packed by itself.  A group's task holds lengths
    and checksums, not tokens, and its pieces fill many sequences, so little room is
    lost where groups end.

    Takes `doc_id` and `text`, ignoring other columns.  Returns a row per piece:
    the columns of `token_pieces`, `sequence_id` and `offset`, the piece's place in
    its sequence; places start at 0 and have no gaps.

    A null or empty text is a document of one token, `end`.  Repeated rows are packed
    once each.  An empty table gives no rows.
    """
    # The closing token of each document counts as four bytes, about what a token stands for.
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 4)).first()[0]
    groups = -(-(size or 1) // GROUP_BYTES)
    pieces = token_pieces(docs, tokenizer, capacity, end).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups)))

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        return _pack_group(key[0].as_py(), table, capacity)

    return pieces.groupBy("bucket").applyInArrow(packed, PIECE_SCHEMA + ", sequence_id long, offset long")
