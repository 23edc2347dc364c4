"""Substring, SimHash and embedding deduplication against brute force over small rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from tripstack.llm import components, embeddings, simhash, substrings

DOCS = "doc_id long, text string, anchor string, source string"


def brute_repeats(docs, window):
    words = {i: (t or "").split() for i, t in docs}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    out = {}
    for i, held in words.items():
        gone = set()
        for at in range(len(held) - window + 1):
            if first[tuple(held[at : at + window])] < i:
                gone.update(range(at, at + window))
        kept = " ".join(w for n, w in enumerate(held) if n not in gone)
        out[i] = (len(held), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("window", [12, 50])
def test_repeats_match_brute_force(spark, window):
    rng = random.Random(window)
    draw = lambda n: [f"w{rng.randrange(4000)}é" for _ in range(n)]
    passages = [draw(window + extra) for extra in (0, 0, 1, 9, 60)]
    docs = [(0, None), (1, ""), (2, " \n\t "), (3, " ".join(["same"] * (3 * window)))]
    for number in range(4, 70):
        parts = [draw(rng.randrange(0, 40))]
        for _ in range(rng.randrange(0, 4)):
            passage = rng.choice(passages)
            cut = rng.choice([0, 0, 1, 5])
            parts += [passage[cut:], draw(rng.randrange(0, 30))]
        docs.append((number, rng.choice(["", "\n"]) + rng.choice([" ", "  "]).join(sum(parts, []))))
    docs += [(100, docs[10][1]), (101, docs[10][1]), (102, " ".join(["same"] * (2 * window)))]
    frame = spark.createDataFrame([(i, t, "x", "s") for i, t in docs], DOCS)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(frame, window, digest=True).collect()}
    assert found == brute_repeats(docs, window)
    assert sum(x[1] for x in found.values()) > 1000


def test_repeats_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([(None, text, "", ""), (1, text, "", ""), (1, text, "", ""), (2, text, "", "")], DOCS)
    assert sorted((r.doc_id or 0, r.n_removed) for r in substrings.remove_repeats(frame).collect()) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert substrings.remove_repeats(frame.limit(0)).count() == 0


def brute_simhash(text, size=4):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_fingerprints_share_a_key():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in bits], dtype=np.uint64)
    keys, rows = simhash.fingerprint_keys(np.concatenate([bits, bits ^ flips]))
    held = [set() for _ in range(2 * len(bits))]
    for key, row in zip(keys.tolist(), rows.tolist()):
        held[row].add(key)
    assert all(held[i] & held[i + len(bits)] for i in range(len(bits)))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = [[f"Wort{rng.randrange(900)}" for _ in range(400)] for _ in range(6)]
    docs = [(0, None), (1, ""), (2, "One"), (3, "one"), (4, "a b c"), (5, "É é")]
    for number in range(6, 90):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        docs.append((number, " ".join(words)))
    frame = spark.createDataFrame([(i, t, "x", "s") for i, t in docs], DOCS)
    found = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicates(frame).collect()}
    marks = {i: brute_simhash(t) for i, t in docs}
    near = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 4]
    expected = groups(marks, near)
    assert found == {i: (marks[i], expected[i]) for i in marks}
    assert len(set(expected.values())) < len(docs) - 30
    kept = simhash.drop_near_duplicates(frame.union(frame))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_long_runs_of_near_fingerprints_are_grouped():
    rng = np.random.default_rng(2)
    bits = np.unique(np.concatenate([np.uint64(7) ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)), rng.integers(0, 2**64, 60, dtype=np.uint64)]))
    found = simhash._links(np.zeros(len(bits), np.int64), bits, 4)
    linked = [(a, b) for a in bits.tolist() for b in bits.tolist() if a < b and (a ^ b).bit_count() <= 4]
    expected = groups(bits.tolist(), linked)
    got = groups(bits.tolist(), [(a % 2**64, b % 2**64) for a, b in zip(found["a"].to_pylist(), found["b"].to_pylist())])
    assert got == expected


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(150)] + [(500, 500), (700, 600), (600, 700)]
    random.Random(5).shuffle(chain)
    found = {r.node: r.root for r in components.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 151)}, 700: 600}


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 24))
    rows = []
    for number in range(160):
        vector = centres[number % 5] + rng.normal(size=24) * rng.choice([0.02, 0.1, 0.14, 0.2, 1.0])
        rows.append((number, [float(x) for x in vector.astype(np.float32)], number % 2, "x"))
    rows += [(200, rows[3][1], 1, "x"), (201, [2 * x for x in rows[3][1]], 1, "x"), (202, rows[3][1], None, "x"), (203, None, 1, "x")]
    rows += [(204, [0.0] * 24, 1, "x"), (205, [0.0] * 24, 1, "x"), (206, [float("nan")] * 24, 1, "x"), (207, [None] * 24, 1, "x"), (208, [], 1, "x"), (209, [1.0], 1, "x"), (210, [3.0], 1, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string")
    nameless = spark.createDataFrame([(None, rows[3][1], 1, "x")] * 2, frame.schema)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(frame.union(nameless)).collect()}
    assert found.pop(None) == (0, None, True)

    def cosine(a, b):
        if not a or not b or len(a) != len(b) or None in a or None in b:
            return 0
        a, b = np.array(a), np.array(b)
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return a @ b / size if size > 0 else 0

    linked = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[2] is not None and a[2] == b[2] and cosine(a[1], b[1]) >= 0.98]
    roots = groups([r[0] for r in rows], linked)
    assert found == {i: (sum(i in x for x in linked), roots[i], roots[i] == i) for i in roots}
    assert 20 < len(linked)
    assert embeddings.near_vectors(frame.limit(0)).count() == 0
