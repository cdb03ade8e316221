"""Vector codes against a plain computation over the same whole numbers."""

import hashlib
import math
import random

import numpy as np

from returnscope.llm import vector_codes as codes


def plain_codes(rows, parts, entries, rounds, scale):
    kept = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[:2])
    table = np.array([v for _, v, _ in kept])
    width, found, books = table.shape[1] // parts, [], []
    for k in range(parts):
        part = table[:, k * width : (k + 1) * width]
        book = part[:entries].copy()
        for last in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            code = distance.argmin(axis=1)
            if last < rounds:
                for e in set(code):
                    book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        found.append((code, distance.min(axis=1)))
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    errors = [int(sum(d[r] for _, d in found)) for r in range(len(kept))]
    sums = {}
    for (_, _, label), e in zip(kept, errors):
        sums[label] = sums.get(label, 0) + e
    return sorted((i, "".join(f"{c[r]:02x}" for c, _ in found), errors[r], sums[label], digest) for r, (i, _, label) in enumerate(kept))


def test_codes_equal_the_plain_computation(spark):
    rng = random.Random(5)
    rows = [(i, [round(rng.gauss(0, 0.2), 2) for _ in range(8)], rng.choice((None, 1, 2))) for i in range(300)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(200)] + [rows[3], rows[3]]  # copies and repeated rows
    rows += [(-1, None, 1), (-2, [float("nan")] * 8, 1), (-3, [float("inf")] + [0.0] * 7, None), (-4, [None] + [0.0] * 7, 2), (-5, [], 2)]
    table = spark.createDataFrame(rows, "key bigint, v array<double>, label int").selectExpr("key", "v", "label", "'x' as id", "1 as code")
    found = codes.vector_codes(table, "key", "v", "label", parts=4, entries=20, rounds=3, scale=100)
    assert found.columns == ["key", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_codes(rows, 4, 20, 3, 100)


def test_fewer_vectors_than_entries_and_none(spark):
    rows = [(2, [0.5, -0.5, 0.0, 1.0], None), (9, [0.5, 0.5, 0.0, 1.0], None)]
    table = spark.createDataFrame(rows, "id bigint, v array<float>, label string")
    assert [(r.error, r.label_error) for r in codes.vector_codes(table, "id", "v", "label").collect()] == [(0, 0), (0, 0)]
    assert codes.vector_codes(table.limit(0), "id", "v", "label").count() == 0


def test_trie_walk_with_many_branches_and_large_numbers():
    rng = np.random.default_rng(1)
    for top, width in ((3, 5), (2000, 3), (codes.LARGEST - 1, 2)):
        parts = np.unique(rng.integers(-top, top, size=(3000, width)), axis=0)
        entries = rng.integers(-top, top, size=(17, width))
        distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
        code, least = codes.nearest_entries(parts, entries)
        assert (code == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()
