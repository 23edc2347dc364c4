"""Vector codes against plain whole-number k-means over small rows."""

import hashlib
import math
import random

import numpy as np
import pytest

from tripstack.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string, code int"


def brute_codes(rows, parts, size, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:size]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min((gap(v, e), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            held = {}
            for _, v, _ in kept:
                held.setdefault(nearest(cut(v, p), books[p])[1], []).append(cut(v, p))
            for n, members in held.items():
                books[p][n] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, label, [nearest(cut(v, p), books[p]) for p in range(parts)]) for i, v, label in kept]
    errors = {}
    for _, label, near in found:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in near)
    checksum = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{n:02x}" for _, n in near), sum(d for d, _ in near), errors[label], checksum) for i, label, near in found)


@pytest.mark.parametrize("size", [4, 20, 256])
def test_codes_match_brute_force(spark, size):
    rng = random.Random(size)
    near = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    draw = lambda: [float(np.float32(x + rng.gauss(0, 0.2))) for x in rng.choice(near)]
    rows = [(i, draw(), rng.choice([1, 2, None])) for i in range(150)]
    rows += [(150 + i, [0.5, 0.25] * 4, 1) for i in range(60)]  # equal vectors, so ties between entries
    rows += [(300, None, 1), (301, [None] + [0.0] * 7, 1), (302, [math.nan] * 8, 2), (303, [math.inf] * 8, 2), (304, [0.0] * 8, 2)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = vector_codes.compress(frame, parts=4, size=size, rounds=3)
    assert sorted(map(tuple, found.collect())) == brute_codes(rows, 4, size, 3)


def test_search_finds_the_first_nearest_entry():
    rng = np.random.default_rng(3)
    entries, points = rng.integers(-4, 4, (90, 3)), rng.integers(-6, 6, (5000, 3))
    gaps = ((points[:, None] - entries) ** 2).sum(axis=2)
    best, distance = vector_codes.NeighbourLists(entries).nearest(points)
    assert (best == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_odd_lengths_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1), (2, [1.0, 2.0, 3.5], 1), (3, [1.0], 1), (4, [1e30, -1e30, 0.0], 1), (2, [1.0, 2.0, 3.5], 1)]
    found = vector_codes.compress(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), parts=2, size=4).collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 2, 4] and {r.error for r in found} == {0}
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(empty).collect() == []
    assert vector_codes.compress(empty).columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
