"""Repeated passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from lexilink.llm.substrings import COVER, PERIOD, remove_repeats, repeated_passages


def brute(texts, window):
    words = {k: re.findall(r"[^ \t-\r]+", t or "") for k, t in texts.items()}
    seen = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for k, w in words.items():
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(window)}
        out[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_documents(spark, sf0001, sf001):
    for folder in (sf0001, sf001):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        expected = {k: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for k, (n, gone, t) in brute(texts, 35).items()}
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark, folder).collect()} == expected


def test_repeated_and_missing_ids(spark, tmp_path):
    words = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d"), (3, "c")]
    spark.createDataFrame([(i, words[n]) for i, n in rows], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((str(r.doc_id), r.n_words, r.n_removed) for r in repeated_passages(spark, str(tmp_path)).collect())
    assert got == [("1", 50, 0), ("2", 50, 0), ("2", 50, 50), ("3", 50, 50), ("None", 50, 0)]


def test_odd_texts(spark):
    rng = random.Random(5)
    shared = [" ".join(rng.choices("abc", k=n)) for n in (24, 25, 26, 60)]
    texts = {i: "\n".join(f"w{rng.random()} " * rng.randint(0, 30) + rng.choice(shared) for _ in range(rng.randint(1, 4))) for i in range(40)}
    texts |= {100: None, 101: "", 102: "x " * 3000, 103: " \t\n", 104: "É\xa0a " * 12}
    df = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, positions int")
    rows = {r.doc_id: r for r in remove_repeats(df, window=25).collect()}
    assert {k: (r.n_words, r.n_removed, " ".join(re.findall(r"[^ \t-\r]+", r.text or ""))) for k, r in rows.items()} == brute(texts, 25)
    assert rows[100].text is None and rows[104].text == texts[104]
    assert remove_repeats(df.limit(0)).count() == 0
