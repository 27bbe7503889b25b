"""Fingerprints follow the votes of their terms, and the search misses none within its distance."""

from __future__ import annotations

import random

from lexilink.llm.fingerprints import fingerprint_report, fingerprints, within_distance


def test_likeness_follows_shared_text(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(4000)]
    texts = [" ".join(rng.sample(words, 300)) for _ in range(40)]
    rows = [(i, (i + 1) % 40, t, t[: len(t) // 2] + texts[(i + 1) % 40][: len(t) // 2]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, next_id long, text string, edited string")
    report = fingerprint_report(df).collect()
    assert len(report) == 40 and all(r.near_edited > 0.57 and r.near_next < 0.68 for r in report)
    assert sum(r.near_edited > r.near_next for r in report) >= 39


def test_report_of_repeated_and_missing_ids(spark):
    rows = [(1, 2, "a b", "a"), (1, 2, "a b", "a"), (2, None, "a b", None), (None, 1, "c", "c"), (3, 9, "c", "c")]
    report = fingerprint_report(spark.createDataFrame(rows, "doc_id long, next_id long, text string, edited string")).collect()
    found = {r.doc_id: (r.n_chars, r.near_edited == 1, r.near_next) for r in report}
    assert len(report) == 4 and found[1] == (3, False, 1.0) and found[2] == (3, False, None)
    assert found[3] == (1, True, None) and found[None][2] < 1


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "a b"), (4, "a \n b"), (5, "a b"), (5, "a b"), (6, "word " * 50000), (7, "é"), (None, "é")]
    df = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, high int")
    found = {r.doc_id: r.fingerprint for r in fingerprints(df, "doc_id").collect()}
    assert found[1] == found[2] and found[3] == found[4] == found[5] and found[7] == found[None]
    assert len({found[k] for k in (1, 3, 6, 7)}) == 4 and all(len(f) == 32 for f in found.values())
    assert fingerprints(df.limit(0), "doc_id").count() == 0


def test_votes(spark):
    """A text of three terms has each bit that two of their hashes have."""
    single = spark.sql("SELECT xxhash64('a','b') a, xxhash64('b','c') b, xxhash64('c', cast(null as string)) c").first()
    row = fingerprints(spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), "doc_id").first()
    a, b, c = single
    assert row.high == (a & b) | (a & c) | (b & c)


def test_search_finds_all_within_distance(spark):
    rng = random.Random(2)
    stored = [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(200)]
    for high, low in stored[:100]:
        for _ in range(2):
            flips = rng.sample(range(126), rng.randint(0, 6))
            stored.append((high ^ sum(1 << f for f in flips if f < 63), low ^ sum(1 << f - 63 for f in flips if f >= 63)))
    df = spark.createDataFrame(stored, "high long, low long")
    near = lambda a, b: (a[0] ^ b[0]).bit_count() + (a[1] ^ b[1]).bit_count()
    for radius in (0, 3):
        expected = {(*a, *b, near(a, b)) for a in set(stored[:50]) for b in set(stored) if near(a, b) <= radius}
        assert {tuple(r) for r in within_distance(df.limit(50), df, radius).collect()} == expected
