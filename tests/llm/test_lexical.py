"""Ranked search for many items against scores computed for every pair."""

from __future__ import annotations

import math
import re
from collections import Counter

from lexilink.llm.lexical import benchmark_matches, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(items, documents, k=20):
    counts = [(d, Counter(terms(t))) for d, t in documents]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if c[t]
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found |= {(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])}
    return found


def test_benchmark(spark, sf0001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    documents = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = benchmark_matches(spark, sf0001).collect()
    assert len(got) == len({(r.item_id, r.rank) for r in got})
    assert {tuple(r) for r in got} == brute(items, documents)


def test_odd_rows_and_many_blocks(spark):
    items = [(1, "Red fox"), (2, "fox fox, FOX?"), (3, None), (4, " .,"), (5, "Éa éa"), (6, "red_fox 7"), (None, "red")]
    documents = [(i, "fox " * (i % 4) + "red den") for i in range(40)] + [
        (50, None), (51, ""), (52, "--"), (53, "éa Éa ÉA"), (53, "éa Éa ÉA"), (None, "red fox fox"), (54, "7 " + "long " * 50_000), (54, "other 7")]
    kind = "{} long, text string, score string"
    asked = spark.createDataFrame([(*r, "x") for r in items], kind.format("item_id"))
    stored = spark.createDataFrame([(*r, "x") for r in documents], kind.format("doc_id"))
    want = brute([i for i in items if i[0] is not None], documents, 5)
    for chars in (10**6, 10):
        assert {tuple(r) for r in best_documents(asked, stored, k=5, block_chars=chars).collect()} == want
    assert best_documents(asked, stored.limit(0)).count() == 0
    assert best_documents(asked.limit(0), stored).count() == 0
