"""Vector codes against a plain computation of all distances."""

from __future__ import annotations

import math
import random

import numpy as np

from shipwise.llm import vector_codes
from shipwise.llm.vector_codes import compress, nearest_entries


def plain(vectors, parts, entries, rounds):
    """Codes and errors of [(key, components)], from all distances in whole numbers."""
    whole = {k: [math.floor(256 * x) for x in v] for k, v in vectors}
    width = len(next(iter(whole.values())))
    cut = [(p * width // parts, (p + 1) * width // parts) for p in range(parts)]
    books = [[whole[k][a:b] for k in sorted(whole)[:entries]] for a, b in cut]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, (a, b) in enumerate(cut):
            groups = {}
            for v in whole.values():
                groups.setdefault(nearest(v[a:b], books[p])[1], []).append(v[a:b])
            for e, members in groups.items():
                books[p][e] = [sum(column) // len(members) for column in zip(*members)]
    out = {}
    for k, v in whole.items():
        found = [nearest(v[a:b], books[p]) for p, (a, b) in enumerate(cut)]
        out[k] = [e for _, e in found], sum(d for d, _ in found)
    return out, books


def test_codes_match_all_distances(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "SUBTREE", 3)
    draw = random.Random(8)
    for width, parts in ((12, 4), (7, 3), (2, 4)):
        vectors = [(i, [draw.choice([-0.5, -0.01, 0.0, 0.01, 0.3, draw.random()]) for _ in range(width)])
                   for i in range(300)]
        vectors += [(i + 300, vectors[7][1]) for i in range(200)]  # a third are copies
        coded, books = compress(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"),
                                parts=parts, entries=9)
        expected, expected_books = plain(vectors, parts, 9, 2)
        assert [b.tolist() for b in books] == expected_books
        assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == expected


def test_the_trie_finds_the_first_nearest_entry():
    draw = np.random.default_rng(1)
    for size in (1, 50, 9000):
        parts = np.unique(draw.integers(-9, 9, (size, 4)), axis=0)
        entries = draw.integers(-9, 9, (20, 4))
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        entry, distance = nearest_entries(parts, entries)
        assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5, 1.0], "a"), (1, [0.5, 1.0], "a"), (2, None, "b"), (3, [math.nan, 0.0], "c"), (4, [None, 0.0], "d"),
            (5, [math.inf, 0.0], None), (6, [1.0], "e"), (7, [], "f"), (8, [-0.001, 1e9], "g"), (None, [-0.001, 0.0], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string")
    coded, books = compress(frame, parts=2)
    assert sorted((str(r.vec_id), r.row.key, r.codes, r.error) for r in coded.collect()) == [
        ("1", "a", [0, 0], 0), ("1", "a", [0, 0], 0), ("None", None, [2, 2], 0)]
    coded, books = compress(frame.filter("vec_id = 2"))
    assert coded.count() == 0 and sum(map(len, books)) == 0
