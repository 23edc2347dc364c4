"""Near-duplicate documents by SimHash, found with a Golay code.

A document's fingerprint has 64 bits.  To find all pairs that differ in at most
four of them without comparing all, the fingerprint is cut into three segments
of 21 or 22 bits.  Four errors leave at least two segments with two errors or
fewer.  The binary Golay code has the property that any two 23-bit words at
distance two or less lie within distance four of a common codeword, and no word
has more than six codewords that near.  So each segment is decoded to its near
codewords' indices, and each pair of segments gives keys made of one index each:
fingerprints that differ in at most four bits always share a key.  Those that
share a key are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.arrays import merge_links, slabs
from tripstack.llm.components import components
from tripstack.llm.storage import stored

SEED = 42
MAX_DISTANCE = 4
#: First bit and width of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
_GENERATOR = 0b101011100011
_LENGTH = 23


def _remainder(word: int) -> int:
    for bit in range(_LENGTH - 1, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and the high 11 bits; per remainder, the error patterns of up to four bits."""
    low = np.array([_remainder(x) for x in range(1 << 12)], dtype=np.int64)
    high = np.array([_remainder(x << 12) for x in range(1 << 11)], dtype=np.int64)
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(MAX_DISTANCE + 1):
        for bits in combinations(range(_LENGTH), weight):
            errors[_remainder(sum(1 << b for b in bits))].append(sum(1 << b for b in bits))
    patterns = np.full((1 << 11, max(map(len, errors))), -1, dtype=np.int64)
    for row, found in enumerate(errors):
        patterns[row, : len(found)] = found
    return low, high, patterns


_tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []


def _near_codewords(segment: np.ndarray) -> np.ndarray:
    """Indices of the codewords within distance four, one row per segment value; -1 fills short rows."""
    if not _tables:
        _tables.append(_golay_tables())
    low, high, patterns = _tables[0]
    errors = patterns[low[segment & 0xFFF] ^ high[segment >> 12]]
    return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11)


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of 64-bit fingerprints, and the index of the fingerprint that each belongs to."""
    near = [_near_codewords(((fingerprints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in SEGMENTS]
    keys, rows = [], []
    for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        pairs = (near[i][:, :, None] << 12 | near[j][:, None, :]) | number << 24
        row, a, b = np.nonzero((near[i] >= 0)[:, :, None] & (near[j] >= 0)[:, None, :])
        keys.append(pairs[row, a, b])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    stops = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), stops.tolist())), np.uint64, n)
    # Four 16-bit counters share a word, so 16 sums count all 64 bits.
    lanes = np.uint64(0x0001000100010001)
    counts = np.zeros((16, 4), dtype=np.int64)
    for at in range(0, n, 0xFFFF):
        part = hashes[at : at + 0xFFFF]
        sums = np.array([((part >> np.uint64(bit)) & lanes).sum(dtype=np.uint64) for bit in range(16)], dtype=np.uint64)
        counts += (sums[:, None] >> (np.arange(4, dtype=np.uint64) * np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64)
    over = counts * 2 > n
    return sum(1 << (bit + 16 * lane) for bit, lane in zip(*np.nonzero(over)))


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        texts = batch.column("text").cast(pa.large_binary())
        found = np.array([simhash(x.as_py() or b"", shingle) for x in texts], dtype=np.uint64)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "bits": found.view(np.int64)})


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """`doc_id` and `bits`, the SimHash of each whole text as a signed 64-bit number.

    Words are separated by white space, with A to Z in lower case; shingles are
    `shingle` words joined by spaces, repeats counted.  A text with fewer words
    is one shingle; a null text or one without words has fingerprint 0.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_fingerprint_rows, shingle=shingle), "doc_id long, bits long")


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1024):
            bits = np.asarray(batch.column("bits"))[at : at + 1024]
            keys, rows = fingerprint_keys(bits.view(np.uint64))
            yield pa.RecordBatch.from_pydict({"key": keys, "bits": bits[rows]})


#: A run of equal keys up to this long is compared pair by pair, all runs at once.
SHORT_RUN = 16


def _near_in_run(bits: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups within one long run: each fingerprint with the least of its group.

    Walks the groups: everything near a reached fingerprint leaves the rest at
    once, so a group of near copies is not compared pair by pair.
    """
    rest, roots, members = bits, [], []
    while len(rest):
        group, queue = [rest[:1]], [rest[0]]
        rest = rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue.pop()) <= limit
            if near.any():
                group.append(rest[near])
                queue.extend(rest[near])
                rest = rest[~near]
        found = np.concatenate(group)
        if len(found) > 1:
            root = found.view(np.int64).min()
            members.append(found.view(np.int64))
            roots.append(np.full(len(found), root))
    return (np.concatenate(roots), np.concatenate(members)) if roots else (np.zeros(0, np.int64),) * 2


def _links(keys: np.ndarray, bits: np.ndarray, limit: int) -> pa.RecordBatch:
    """Links among fingerprints of equal keys, which lie together."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(keys)))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    long = np.repeat(sizes > SHORT_RUN, sizes)
    for step in range(1, SHORT_RUN):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & ~long[step:])
        if not len(at):
            break
        at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= limit]
        left.append(bits[at].view(np.int64))
        right.append(bits[at + step].view(np.int64))
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        roots, members = _near_in_run(bits[start : start + size], limit)
        left.append(roots)
        right.append(members)
    pairs = np.stack([np.concatenate(left), np.concatenate(right)])
    pairs = np.unique(np.sort(pairs[:, pairs[0] != pairs[1]], axis=0), axis=1)
    return pa.RecordBatch.from_pydict({"a": pairs[0], "b": pairs[1]})


def _link_rows(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints with equal keys; rows come sorted by key, and a run can span batches."""
    keys, bits = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for batch in batches:
        if not len(batch):
            continue
        new_keys, new_bits = np.asarray(batch.column("key")), np.asarray(batch.column("bits")).view(np.uint64)
        cut = int(np.searchsorted(new_keys, new_keys[-1]))
        if cut or (len(keys[-1]) and keys[-1][-1] != new_keys[-1]):
            yield _links(np.concatenate([*keys, new_keys[:cut]]), np.concatenate([*bits, new_bits[:cut]]), limit)
            keys, bits = [], []
        keys.append(new_keys[cut:])
        bits.append(new_bits[cut:])
    yield _links(np.concatenate(keys), np.concatenate(bits), limit)


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits, directly or through others.

    Takes `doc_id` and `text`, ignoring other columns; returns per row `doc_id`,
    `bits` (the fingerprint) and `component_id`: the least `doc_id` that the
    document reaches by links of at most `max_distance` (up to 4) bits.

    Equal fingerprints are one node from the start, so exact copies cost no
    comparison.  Null and empty texts have fingerprint 0 and are linked like any
    other.  Repeated rows each get their group.  A null `doc_id` joins a group but
    never names it, unless all its members lack one.  An empty table gives no rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    marked = fingerprints(docs, shingle).transform(stored)
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    keyed = nodes.select("bits").mapInArrow(_key_rows, "key long, bits long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(partial(_link_rows, limit=max_distance), "a long, b long")
    roots = components(links)
    grouped = nodes.join(roots, nodes["bits"] == roots["node"], "left").select("bits", F.coalesce("root", "bits").alias("root"), "first")
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "root").select(F.bitwise_not("bits").alias("turned"), "component_id")
    return marked.join(named, F.bitwise_not(marked["bits"]) == named["turned"]).select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents that give their group its name: one of each, with all its columns.

    Of repeated rows with one `doc_id`, one stays; rows without a `doc_id` stay.
    """
    firsts = near_duplicates(docs, shingle, max_distance).where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(firsts, docs["doc_id"] == firsts["_first"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
