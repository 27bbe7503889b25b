"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from lexilink.operators.components import connected_components


def brute(edges):
    label = {v: v for e in edges for v in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("kind", ["random", "path", "star"])
def test_components(spark, kind):
    rng = random.Random(3)
    edges = {
        "random": [(rng.randrange(80), rng.randrange(80)) for _ in range(60)],
        "path": [(i, i + 1) for i in rng.sample(range(60), 55)],
        "star": [(50, i) for i in range(100)],
    }[kind]
    edges = [e for e in edges if e[0] != e[1]]
    df = spark.createDataFrame([*edges, *edges, (500, 500), (501, None)], "a long, b long")
    rows = connected_components(df).collect()
    assert {r.vertex: r.component for r in rows} == brute(edges) and len(rows) == len(brute(edges))


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
