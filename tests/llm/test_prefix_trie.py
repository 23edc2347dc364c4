"""The conversation trie against a brute-force one over small made-up conversations."""

import hashlib
import random

import pytest

from tripstack.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string, path int"


def brute_nodes(conversations):
    members = {}
    for conv_id, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv_id, len(turns)))
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    out = {}

    def total(node):
        below = [total(c) for c in children.get(node, [])]
        ids = sorted(i for i, n in members[node] if n == len(node))
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves, saved = sum(x[0] for x in below) or 1, saved + sum(x[1] for x in below)
        least = lambda n: min(i for i, _ in members[n])
        out[least(node), len(node)] = (
            least(node[:-1]) if node else None, len(members[node]), len(below), leaves, saved,
            hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
        )
        return leaves, saved

    if conversations:
        total(())
    return out


def nodes_of(spark, conversations, pieces=7):
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in conversations], SCHEMA).repartition(pieces)
    rows = trie.prefix_trie(frame).collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_nodes_match_brute_force(spark, partitions, monkeypatch):
    monkeypatch.setattr(trie, "PIECE_BITS", 3)
    rng = random.Random(partitions)
    draw = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["é", "no", "", None, "yes " * 50]))
    conversations = [(i, [draw() for _ in range(rng.choice([0, 1, 2, 3, 5]))]) for i in range(300)]
    conversations += [(300 + i, [("user", "copy"), ("assistant", "same")]) for i in range(100)]  # a large group of copies
    conversations += [(400, None), (401, [None, ("user", None)]), (402, [("user", "on and on")] * 500)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plain = [(i, [x or (None, None) for x in t or []]) for i, t in conversations]
        assert nodes_of(spark, conversations) == brute_nodes(plain)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_few_rows(spark):
    assert nodes_of(spark, []) == {}
    assert nodes_of(spark, [(None, [("user", "no number")])]) == {}
    assert nodes_of(spark, [(7, None)]) == brute_nodes([(7, None)])
    repeated = [(7, [("user", "a")]), (7, [("user", "a")]), (5, [("user", "a"), ("user", "b")])]
    assert nodes_of(spark, repeated) == brute_nodes(repeated)
    assert trie.shared_turns(b"a" * 48, b"a" * 40 + b"b" * 8) == 2
