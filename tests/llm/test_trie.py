"""Fingerprint groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from lexilink.llm.trie import close_paths, fingerprint_groups, near_prints, print_groups, simhash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\r\x0b\x0c":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """The smallest print that each one reaches."""
    left, found = set(prints), {}
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {p for p in left if any((p ^ q).bit_count() <= radius for q in new)}
            left -= new
        found |= dict.fromkeys(group, min(group))
    return found


def brute(rows, radius=4):
    prints = [plain_simhash(text) for _, text in rows]
    group = components(prints, radius)
    lows = {}
    for (doc_id, _), p in zip(rows, prints):
        if doc_id is not None:
            lows[group[p]] = min(doc_id, lows.get(group[p], doc_id))
    return sorted(((d, f"{p:016x}", lows.get(group[p])) for (d, _), p in zip(rows, prints)), key=str)


def test_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, fingerprint_groups(spark, sf0001).collect()), key=str) == brute(rows)


def test_traversal_finds_every_pair_within_the_radius():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, np.uint64) * np.uint64(2)
    flips = np.uint64(1) << rng.integers(0, 64, (12, 40, 3), np.uint64)
    x = np.unique(centres[:, None] ^ np.bitwise_xor.reduce(flips, 2))
    for radius in (0, 1, 4):
        found = [(int(i), int(j)) for a, b in close_paths(x, x, 0, 0, radius) for i, j in zip(a, b)]
        near = np.triu(np.bitwise_count(x[:, None] ^ x) <= radius, 1)
        first_block = np.bitwise_count((x[:, None] ^ x) >> np.uint64(43)) <= radius // 3
        near, sure = ({(int(i), int(j)) for i, j in zip(*np.nonzero(m))} for m in (near, near & first_block))
        assert len(found) == len(set(found)) and sure <= set(found) <= near


def test_split_nodes_link_the_same_prints(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)] + [0, (1 << 64) - 1]
    prints = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for c in centres for _ in range(15)}
    signed = [(p - (p >> 63 << 64),) for p in prints]
    df = spark.createDataFrame([*signed, (None,)], "print long")
    whole = components(prints, 4)
    for held in (1 << 16, 40):
        links = [tuple(v % (1 << 64) for v in r) for r in near_prints(df, held=held).collect()]
        assert all(whole[a] == whole[b] for a, b in links)
        group = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        assert group == whole


def test_odd_rows(spark):
    long_text = "Ab cd\tef " * 70_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one\ttwo"), (5, "É é"), (5, "É é"), (None, "one two"),
            (None, "alone here"), (7, long_text), (8, long_text + "x")]
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component_id string")
    assert sorted(map(tuple, print_groups(df).collect()), key=str) == brute(rows)
    assert print_groups(df.limit(0)).count() == 0
    assert simhash("one two") == xxhash.xxh64_intdigest(b"one two", 42)
