"""The trie of conversations that begin alike: which openings are shared, by how many.

Each distinct conversation becomes a string of fixed-size turn digests.  Sorted,
conversations with a common opening lie side by side, and the digests that two
neighbours share form an edge of that depth.  Each partition joins its neighbours
by union-find over these edges, deepest first: every merge is a node where
conversations part.  Nodes that a partition may share with others all lie on the
paths of its first and last conversation; only these are merged between partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.llm.storage import stored

#: Bytes of a turn's digest.
DIGEST = 16
#: Low bits of a conversation's number; those alike in the others are joined into one piece of text before hashing.
PIECE_BITS = 16
NO_IDS = hashlib.sha256(b"").hexdigest()


@dataclass
class Fork:
    """A node where conversations part or end: members `low` to `high` of the sorted ones share `depth` turns."""

    depth: int
    low: int
    high: int
    members: int
    first: int
    ends: str | None = None
    children: list[Fork] = field(default_factory=list)
    top_row: list | None = None


def shared_turns(left: bytes, right: bytes) -> int:
    """How many turns two conversations have in common from the start."""
    size = min(len(left), len(right))
    apart = np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size)
    return (int(apart.argmax()) if apart.any() else size) // DIGEST


def forks(paths: list[bytes], members: list[int], firsts: list[int], ends: list[str]) -> Fork:
    """The tree over sorted distinct conversations, by union-find over neighbours, deepest edge first."""
    tops = [Fork(len(p) // DIGEST, i, i, members[i], firsts[i], ends[i]) for i, p in enumerate(paths)]
    group = list(range(len(paths)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    depths = np.array([shared_turns(a, b) for a, b in zip(paths, paths[1:])], dtype=np.int64)
    for edge in np.argsort(-depths, kind="stable").tolist():
        left, right, depth = find(edge), find(edge + 1), int(depths[edge])
        a, b = tops[left], tops[right]
        if a.depth > depth:
            a = Fork(depth, a.low, a.high, a.members, a.first, children=[a])
        a.children += b.children if b.depth == depth else [b]
        a.high, a.members, a.first = b.high, a.members + b.members, min(a.first, b.first)
        group[right], tops[left] = left, a
    return tops[find(0)]


NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("parent_conv_id", pa.int64()),
    ("place", pa.binary()), ("parent_place", pa.binary()), ("last_size", pa.int64()),
])
NODE_COLUMNS = (
    "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "parent_conv_id long, place binary, parent_place binary, last_size long"
)


def _batches(rows: list[list]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 1 << 15):
        columns = zip(*rows[at : at + (1 << 15)])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NODES.types)], schema=NODES)


def _places(path: bytes) -> list[bytes]:
    """A name for every opening of a conversation, equal for equal openings."""
    digest = hashlib.sha256()
    out = [digest.digest()]
    for at in range(0, len(path), DIGEST):
        digest.update(path[at : at + DIGEST])
        out.append(digest.digest())
    return out


def partition_nodes(paths: list[bytes], sizes: list[list[int]], members: list[int], firsts: list[int], ends: list[str]) -> list[list]:
    """All nodes of one partition's conversations.

    A node that holds the first or last conversation may go on in another partition.
    It has a `place`, and its figures leave out children that have one too.
    """
    out, last = [], len(paths) - 1
    places = {0: _places(paths[0]), last: _places(paths[last])}
    top = forks(paths, members, firsts, ends)
    order, pending = [], [(top, 0)]
    while pending:  # parents before children, without recursion
        fork, above = pending.pop()
        order.append((fork, above))
        pending += [(child, fork.depth + 1) for child in fork.children]
    totals: dict[int, tuple[int, int]] = {}
    for fork, highest in reversed(order):
        open_at = places[fork.low] if fork.low == 0 else places[last] if fork.high == last else None
        closed = [totals[id(x)] for x in fork.children if id(x) in totals]
        leaves, saved = sum(x[0] for x in closed), sum(x[1] for x in closed)
        if open_at is None and not fork.children:
            leaves = 1
        children, end = len(closed), fork.ends or NO_IDS
        for depth in range(fork.depth, highest - 1, -1):
            size = sizes[fork.low][depth - 1] if depth else 0
            if open_at is None:
                saved += (fork.members - 1) * size
            parent = fork.first if depth > highest else None
            out.append([
                fork.first, depth, fork.members, children, leaves, saved, end, parent,
                open_at and open_at[depth], open_at[depth - 1] if open_at and depth else None, size,
            ])
            children, end = int(open_at is None), NO_IDS
            if open_at is not None:
                leaves = saved = 0
        if open_at is None:
            totals[id(fork)] = leaves, saved
            fork.top_row = out[-1]
    for fork, _ in order:  # a parent's least member is known only now
        for child in fork.children:
            if row := child.top_row:
                if fork.low == 0 or fork.high == last:
                    row[9] = places[0 if fork.low == 0 else last][fork.depth]
                else:
                    row[7] = fork.first
    return out


def _node_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if len(b)]) else None
    if table is not None:
        columns = [table.column(name).to_pylist() for name in ("path", "sizes", "members", "first", "ends")]
        yield from _batches(partition_nodes(*columns))


def _finish_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the merged nodes from the deepest to the root, and name their parents."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    known = {row["place"]: row for row in rows}
    for row in sorted(rows, key=lambda row: -row["depth"]):
        row["n_leaves"] = row["n_leaves"] if row["n_children"] else 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["last_size"]
        if parent := known.get(row["parent_place"]):
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
            row["parent_conv_id"] = parent["conv_id"]
    yield from _batches([[row.get(name) for name in NODES.names] for row in rows])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per path, over its pieces of joined numbers, which arrive in order."""
    path, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"ends_path": [path], "ends": [digest.hexdigest()]}, schema=pa.schema([("ends_path", pa.binary()), ("ends", pa.string())]))

    for batch in batches:
        for key, ids in zip(batch.column("path"), batch.column("ids")):
            key = key.as_py()
            if key != path or digest is None:
                if digest is not None:
                    yield done()
                path, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
    if digest is not None:
        yield done()


def _turn_digest(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all conversations by their turns.

    Takes `conv_id` and `turns`, an array of structs with `role` and `text`, ignoring
    other columns.  A node of depth d stands for one distinct sequence of d first turns;
    the conversations that begin with it are its members.  Returns per node:

    `conv_id`, `depth`  the least member and the number of turns, which name the node
    `parent_conv_id`    the parent's `conv_id`; null for the root
    `n_convs`, `n_children`, `n_leaves`  members, children, and childless nodes below or at it
    `saved_tokens`      UTF-8 bytes spared by storing each turn below or at it once
    `ends_sha256`       checksum of the members with no further turn: their numbers, joined by commas

    Null roles and texts count as empty, a null `turns` as no turns.  Rows with a null
    `conv_id` are left out; repeated rows are members of their own.  Without rows there
    is no node.

    Copies are merged before sorting, so frequent conversations cost no more than others.
    One task then sees, of each partition, only the first and the last conversation's path.
    """
    turns = F.coalesce("turns", F.array().cast(dict(conversations.dtypes)["turns"]))
    coded = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, _turn_digest), "")).alias("path"),
        F.transform(turns, lambda t: F.octet_length(F.coalesce(t["text"], F.lit(""))).cast("long")).alias("sizes"),
    ).transform(stored)

    pieces = coded.groupBy("path", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("held"))
    joined = pieces.select("path", "piece", F.array_join(F.col("held").cast("array<string>"), ",").alias("ids"))
    ends = joined.repartition("path").sortWithinPartitions("path", "piece").select("path", "ids").mapInArrow(_ends, "ends_path binary, ends string")
    distinct = coded.groupBy("path").agg(F.any_value("sizes").alias("sizes"), F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first"))
    whole = distinct.join(ends, distinct["path"] == ends["ends_path"]).drop("ends_path")
    nodes = whole.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_node_rows, NODE_COLUMNS).transform(stored)

    shared = nodes.where("place is not null").groupBy("place").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.any_value(name).alias(name) for name in ("depth", "last_size")],
        F.any_value("parent_place", ignoreNulls=True).alias("parent_place"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_IDS, F.col("ends_sha256"))), F.lit(NO_IDS)).alias("ends_sha256"),
    ).coalesce(1).mapInArrow(_finish_shared, NODE_COLUMNS).transform(stored)

    parents = shared.select(F.col("place").alias("_place"), F.col("conv_id").alias("_parent"))
    below = nodes.where("place is null and parent_place is not null")
    below = below.join(parents, below["parent_place"] == parents["_place"]).withColumn("parent_conv_id", F.col("_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("place is null and parent_place is null")
    return inner.select(*columns).union(below.select(*columns)).union(shared.select(*columns))
