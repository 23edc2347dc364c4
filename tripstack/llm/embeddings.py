"""Near-duplicate vectors by binary codes of randomly rotated vectors.

A unit vector is turned by a random rotation and kept as one bit per dimension,
with a correction factor: its inner product with its own code.  The inner product
of a rotated vector with another's code, divided by that factor, is an unbiased
estimate of their cosine, and the factor also bounds the error.  Only pairs whose
upper bound reaches the threshold are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.arrays import merge_links
from tripstack.llm.components import components
from tripstack.llm.storage import stored

#: Vectors of one label that are compared in one block.
BLOCK = 4096
#: Standard deviations in the error bound; the chance that a link exceeds it is under 1e-8.
DEVIATIONS = 6.0


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0].astype(np.float32)


def _code_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that have a direction, with their code and its correction factor."""
    for batch in batches:
        lists = batch.column("embedding").to_pylist()
        ok = [x is not None and len(x) > 0 and None not in x and bool(np.isfinite(x).all()) and any(x) for x in lists]
        held = batch.filter(pa.array(ok, pa.bool_()))
        codes, factors = [], []
        for x in (np.asarray(v, np.float64) for v, good in zip(lists, ok) if good):
            x = x / np.abs(x).max()
            turned = _rotation(len(x)) @ (x / np.linalg.norm(x)).astype(np.float32)
            codes.append(np.packbits(turned > 0).tobytes())
            factors.append(float(np.abs(turned).sum() / np.sqrt(len(x))))
        yield held.append_column("code", pa.array(codes, pa.binary())).append_column("factor", pa.array(factors, pa.float64()))


def _linked(left: np.ndarray, right: np.ndarray, codes: np.ndarray, factors: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of left, row of right) with a cosine of at least `threshold`, in strips."""
    size = left.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    bound = DEVIATIONS * np.sqrt((1 - np.minimum(factors, 1) ** 2) / max(size - 1, 1)) / factors
    least = ((threshold - bound) * factors).astype(np.float32) - np.float32(1e-5)
    turned = left.astype(np.float32) @ _rotation(size).T
    for at in range(0, len(left), 256):
        a, b = np.nonzero(turned[at : at + 256] @ signs.T >= least)
        for part in range(0, len(a), 1 << 17):
            i, j = a[part : part + (1 << 17)] + at, b[part : part + (1 << 17)]
            near = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
            yield i[near], j[near]


def _block_links(low: int, high: int, table: pa.Table, threshold: float) -> pa.Table:
    """Links within one block, or between two blocks of a label."""
    first = np.asarray(table.column("block")) == low
    nodes, copies = np.asarray(table.column("node")), np.asarray(table.column("copies"))
    lists = table.column("embedding").combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    values = np.asarray(lists.flatten()).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    codes, factors = table.column("code").to_pylist(), np.asarray(table.column("factor"))
    for size in np.unique(sizes):  # vectors of different lengths have no cosine
        same = np.flatnonzero(sizes == size)
        vectors = values[starts[same][:, None] + np.arange(size)]
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        within = low == high
        left = np.flatnonzero(first[same])
        right = left if within else np.flatnonzero(~first[same])
        if not len(left) or not len(right):
            continue
        packed = np.frombuffer(b"".join(codes[x] for x in same[right]), np.uint8).reshape(len(right), -1)
        for i, j in _linked(vectors[left], vectors[right], packed, factors[same[right]], threshold):
            a, b = same[left[i]], same[right[j]]
            if within:
                a, b = a[a < b], b[a < b]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = merge_links(root, a, b)
    touched = links > 0
    return pa.table({"node": nodes[touched], "links": links[touched], "root": nodes[root[touched]]})


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine is at least `threshold`.

    Takes `vec_id`, `embedding` and `label`, ignoring other columns.  Returns per row
    `vec_id`, `n_links` (other vectors linked directly), `component_id` (the least
    `vec_id` reachable by links) and `kept` (whether that is its own).

    Equal vectors of a label are one node with a count from the start.  A label's
    nodes are dealt by a hash into blocks of bounded size, and blocks are compared
    in pairs; a task gives link counts and group names, never pairs.  The work still
    grows with the square of a label's distinct vectors, so labels should be fine
    enough (say, cluster numbers) for large tables.

    Vectors that are null, empty, zero or hold a null or non-finite component have no
    link, nor have rows with a null label or `vec_id`, or vectors of different lengths.  Repeated
    rows are linked to each other.  An empty table gives no rows.
    """
    rows = vectors.select("vec_id", "embedding", "label").where("label is not null and embedding is not null and vec_id is not null")
    hashed = rows.select("vec_id", F.struct("label", F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")).alias("same"), "label", "embedding")
    classes = hashed.groupBy("same").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.min("label").alias("label"), F.first("embedding").alias("embedding"))
    kind = dict(vectors.dtypes)
    coded = classes.mapInArrow(_code_rows, f"same {dict(classes.dtypes)['same']}, node long, copies long, label {kind['label']}, embedding {kind['embedding']}, code binary, factor double").transform(stored)

    counts = coded.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).withColumnRenamed("label", "_label")
    dealt = coded.join(counts, coded["label"] == counts["_label"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    paired = paired.select("label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "embedding", "code", "factor")

    def block_links(key: tuple, table: pa.Table) -> pa.Table:
        return _block_links(key[1].as_py(), key[2].as_py(), table, threshold)

    found = paired.groupBy("label", "low", "high").applyInArrow(block_links, "node long, links long, root long").transform(stored)

    links = found.groupBy("node").agg(F.sum("links").alias("links")).withColumnRenamed("node", "_linked")
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "_member")
    named = coded.select("same", "node", "copies").join(links, F.col("node") == F.col("_linked"), "left").join(roots, F.col("node") == F.col("_member"), "left")
    named = named.select(F.col("same").alias("_same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    keyed = vectors.select("vec_id", F.when(F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.col("vec_id").isNotNull(), F.struct("label", F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"))).alias("same"))
    out = keyed.join(named, keyed["same"] == named["_same"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
