"""Numpy helpers for the Arrow functions of this package: word bounds, rolling hashes, window minima.

They work on whole batches: the texts of a batch lie in one byte buffer, and a
`Words` object holds the bounds and hashes of all its words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that separates words: the space and the control characters 9 to 13.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text handled at once; a longer text is handled alone.
SLAB_BYTES = 1 << 20
#: Bits of a packed (hash, position) value that hold the position.
POSITION_BITS = np.uint64(31)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (one to one)."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n-1) modulo 2^64; short tables are kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if len(known) <= 1 << 21:
            _powers[base] = known
    return known[:n]


class RangeHash:
    """64-bit hashes of ranges of a sequence, equal for equal ranges wherever they lie."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers_of(_BASE, len(values)), out=self._sums[1:])
        self._inverse = _powers_of(pow(_BASE, -1, 1 << 64), len(values) + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._inverse[start] + (stop - start).astype(np.uint64))

    def rolling(self, size: int) -> np.ndarray:
        """The hash of every range of `size` values."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size : size + n] - self._sums[:n]) * self._inverse[:n] + np.uint64(size))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def slabs(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the texts of each hold about `size` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64()))
        ends = np.cumsum(sizes)
        at = 0
        while at < len(sizes):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
    # The worker process stays for later tasks and shares the executor's memory.
    pa.default_memory_pool().release_unused()


class Words:
    """Bounds of all words of a text column; `first[i]` is the first word of text i."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_buffer(column)
        inside = ~SPACE[self.data]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        before[self.offsets[self.offsets < len(inside)]] = False
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        after[self.offsets[self.offsets > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            stop = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + (1 << 18), side="right")))
            low = self.starts[at]
            span = RangeHash(_BYTE_VALUES[self.data[low : self.ends[stop - 1]]])
            out[at:stop] = span.of(self.starts[at:stop] - low, self.ends[at:stop] - low)
            at = stop
        return out


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """The position of the least hash in every window; the rightmost of equal ones."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    low = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    packed = np.full(-(-len(hashes) // window) * window, np.iinfo(np.uint64).max, dtype=np.uint64)
    packed[: len(hashes)] = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    blocks = packed.reshape(-1, window)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(backward[:n], forward[window - 1 : window - 1 + n])
    return (low - (least & low)).astype(np.int64)


def merge_links(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of linked items; `root[i]` is the least item of i's group before and after."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shorter := root[root], root):
            root = shorter
