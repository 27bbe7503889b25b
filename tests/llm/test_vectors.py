"""Exact top-k search against a full comparison."""

from __future__ import annotations

import math

import numpy as np

from lexilink.llm.vectors import PivotTable, nearest_embeddings, scaled, top_products


def brute(rows, queries, k):
    found = set()
    for q, a in queries:
        others = [(-sum(x * y for x, y in zip(a, b)), v) for v, b in rows if v != q and len(a) == len(b)]
        found |= {(q, i + 1, v, -s) for i, (s, v) in enumerate(sorted(others)[:k])}
    return found


def test_embeddings(spark, sf0001):
    rows = [
        (r.vec_id, [math.floor(64 * x) for x in r.embedding])
        for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    ]
    got = {tuple(r) for r in nearest_embeddings(spark, sf0001).collect()}
    assert got == brute(rows, [r for r in rows if r[0] % 20 == 0], 20)


def test_odd_vectors_in_many_blocks(spark):
    rows = [(i, [float(i % 3), float(i % 5) - 2, 1.0]) for i in range(60)]
    rows += [(100, None), (101, [float("nan"), 1.0, 1.0]), (102, [None, 1.0, 1.0]), (103, [float("inf"), 0.0, 0.0]), (104, []),
             (105, [1.0]), (106, [2.0]), (107, [0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", scaled("embedding").alias("vector"))
    sound = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i < 100 or i > 104]
    assert {tuple(r) for r in top_products(df, df, k=4, block=7).collect()} == brute(sound, sound, 4)
    assert top_products(df.limit(0), df).count() == 0


def test_missing_and_repeated_ids(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (1, [9, 9]), (2, [3, 1]), (None, [50, 50]), (3, [0, 1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    for block in (1, 8192):
        found = top_products(df.filter("vec_id is null or vector[0] = 1"), df, k=3, block=block)
        assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1, 27), (1, 2, 2, 5), (1, 3, 3, 2)]


def test_many_queries_at_once(spark):
    """One call answers all queries, with ties, few candidates and products too large for doubles."""
    rng = np.random.default_rng(1)
    for n, high in ((700, 3), (5, 3), (700, 2**29)):
        ids, vectors = rng.permutation(n), rng.integers(-high, high, (n, 4))
        found: dict[int, list] = {}
        for query, vec_id, score in zip(*PivotTable(ids, vectors).best(ids[::9], vectors[::9], 6)):
            found.setdefault(query, []).append((vec_id, score))
        rows = [(int(i), [int(x) for x in v]) for i, v in zip(ids, vectors)]
        assert {(q, i + 1, *hit) for q, hits in found.items() for i, hit in enumerate(hits)} == brute(rows, rows[::9], 6)
