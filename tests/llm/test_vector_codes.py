"""Vector codes against k-means that compares every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from squadlake.llm.vector_codes import compress, restore

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows: list[tuple], parts: int, entries: int, rounds: int = 2) -> tuple[dict, list]:
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in [False] * rounds + [True]:
        codes = {i: [min(range(len(b)), key=lambda k: (distance(v[p], b[k]), k)) for p, b in enumerate(books)] for i, v in cut.items()}
        if last:
            return {i: (bytes(c), sum(distance(cut[i][p], books[p][k]) for p, k in enumerate(c))) for i, c in codes.items()}, books
        for p, book in enumerate(books):
            for k in range(len(book)):
                own = [cut[i][p] for i in cut if codes[i][p] == k]
                if own:
                    book[k] = [sum(x) // len(own) for x in zip(*own)]


def made_up_vectors(n: int, size: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size)) * 0.3
    rows = [(int(i), (centres[i % 12] + rng.normal(size=size) * 0.05).tolist(), int(i % 5)) for i in rng.permutation(n)]
    # Ties: coarse vectors, many of them equal.
    rows += [(n + i, (rng.integers(-2, 3, size) / 4).tolist(), None) for i in range(n // 3)]
    bad = [None, [], [None] * size, [math.nan] * size, [0.1] * (size - 1) + [math.inf]]
    return rows + [(10 * n + i, v, 1) for i, v in enumerate(bad)]


@pytest.mark.parametrize(("n", "size", "parts", "entries", "rounds"), [(600, 32, 16, 64, 2), (300, 12, 3, 8, 6), (40, 8, 2, 64, 2), (3, 4, 4, 1, 1)])
def test_equals_brute_force(spark, n, size, parts, entries, rounds):
    rows = made_up_vectors(n, size, n)
    codes, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts, entries, rounds)
    want, want_books = brute_force(rows, parts, entries, rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_restored_vectors_are_close(spark):
    rows = made_up_vectors(500, 32, 9)
    codes, books = compress(spark.createDataFrame(rows, SCHEMA))
    errors = {r.vec_id: r.error for r in codes.collect()}
    originals = {i: v for i, v, _ in rows}
    for r in restore(codes, books).collect():
        off = np.linalg.norm(np.array(r.embedding) - originals[r.vec_id])
        assert off <= math.sqrt(errors[r.vec_id]) / 256 + 0.02


def test_other_columns_and_no_rows(spark):
    one = spark.createDataFrame([(5, [0.5] * 16, "x", 1, 2)], "vec_id long, embedding array<float>, row string, units int, error int")
    codes, _ = compress(one)
    assert [tuple(r) for r in codes.collect()] == [(5, "x", 1, b"\0" * 16, 0)]
    assert compress(one.limit(0))[0].count() == 0
    huge = spark.createDataFrame([(1, [1e300] * 16, 0), (2, [-1e300] * 16, 0)], SCHEMA)
    assert [r.error for r in compress(huge)[0].collect()] == [0, 0]
