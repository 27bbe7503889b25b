"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

from lexilink.llm.near import near_duplicates, near_groups


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\r\x0b\x0c":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(texts, size):
    sets = {k: shingles(t, size) for k, t in texts.items()}
    group, ids = {k: k for k in texts}, sorted(texts)
    by_shingle = {}
    for k in ids:
        for s in sets[k]:
            by_shingle.setdefault(s, []).append(k)
    links = []
    for a in ids:
        shared = {}
        for s in sets[a]:
            for b in by_shingle[s]:
                shared[b] = shared.get(b, 0) + 1
        links += [(a, b) for b, n in shared.items() if b > a and 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return {k: (len(sets[k]), group[k]) for k in texts}


def test_documents(spark, sf0001, sf001):
    for folder in (sf0001, sf001):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = near_duplicates(spark, folder).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute(texts, 2)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_group_chains_and_odd_texts(spark):
    rng = random.Random(7)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(150):  # near copies that are mostly linked through others
        words = list(base)
        for at in rng.sample(range(120), 4):
            words[at] = f"x{rng.random()}"
        texts[i] = " ".join(words)
    for i in range(30):  # each is linked with its neighbours only
        texts[200 + i] = " ".join(f"c{j}" for j in range(4 * i, 4 * i + 100))
    texts |= {300: None, 301: "", 302: " \n", 303: "One", 304: "one", 305: "a b", 306: "A\tB", 307: "z " * 5000, 308: "z z", 309: "É é"}
    df = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, component_id int")
    for size in (2, 5):
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_groups(df, size).collect()} == brute(texts, size)
    assert near_groups(df.limit(0)).count() == 0
