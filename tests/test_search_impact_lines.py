"""Best lines of hits, effects of an index refresh, and the best pages of words from text files."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from lexilink.functions.text import base_name
from lexilink.operators import retrieval as R
from lexilink.plans import corpus
from lexilink.plans.linkrank import best_pages_of_words
from lexilink.session import load_table
from lexilink.sources.dump import read_dump_folder


def best_by_hand(words, lines):
    """(path, byte_pos, n_words) of the best of (path, byte_pos, terms) lines."""
    scored = [(-len(words & terms), path.encode(), pos, path) for path, pos, terms in lines]
    less, _, pos, path = min(scored)
    return path, pos, -less


def test_hit_locations(spark, sf0001):
    lines = defaultdict(list)
    tokens = corpus.corpus_tokens(spark, sf0001).groupBy("path", "byte_pos").agg(F.collect_set("term").alias("terms"))
    for r in tokens.withColumn("doc_name", F.lower(base_name("path"))).collect():
        lines[r.doc_name].append((r.path, r.byte_pos, set(r.terms)))
    words = {r.query_id: set(r.words) for r in R.distinct_queries(load_table(spark, sf0001, "search_queries")).collect()}
    hits = {(r.query_id, r.position, r.doc_name) for r in corpus.batch_search_top10(spark, sf0001).collect()}
    got = corpus.search_hit_locations(spark, sf0001).collect()
    assert {(r.query_id, r.position, r.doc_name) for r in got} == hits and len(got) == len(hits)
    for r in got:
        assert (r.path, r.byte_pos, r.n_words) == best_by_hand(words[r.query_id], lines[r.doc_name])


def page(title, number, text):
    return f"<page><title>{title}</title> <id>{number}</id><text>{text}</text></page>"


def test_best_pages_from_text_files_with_any_line_end(spark, tmp_path):
    # Made-up pages: a shared title, a shared id, a page without an id, missing targets.
    pages = [(f"P{i}", i, f"red fox{'abc'[i % 3]} " + " ".join(f"[[P{(i * j) % 17}]]" for j in range(i % 5))) for i in range(15)]
    pages += [("P3", 90, "red den [[P1]]"), ("Q", 3, "den"), ("R", "x", "red [[P2]]")]
    lines = [page(*p) for p in pages] + ["", "<siteinfo>", "<page> <id>7</id><text>lost</text></page>"]
    for i, end in enumerate(("\n", "\r", "\r\n")):
        folder = tmp_path / f"_{i}"[i % 2 :]
        folder.mkdir()
        (folder / "dump.txt").write_bytes("".join(line + end for line in lines[i::3]).encode())
    dump = read_dump_folder(spark, str(tmp_path))
    read = Counter(r.line for r in dump.collect())
    assert set(read) <= set(lines)
    kept = [p for p in pages if page(*p) in read]
    links = [(t, re.findall(r"\[\[(.*?)\]\]", text)) for t, _, text in kept]
    ranks = {t: 1 / sum(read.values()) for t, _ in links}
    for step in range(10):
        received, degree = defaultdict(float), Counter()
        for t, own in links:
            degree[t] += len(own)
        for t, own in links:
            for target in own:
                received[target] += float(np.float32(ranks[t] / (len(own) if step == 0 else degree[t])))
        ranks = {t: 0.15 + 0.85 * received[t] for t in ranks}
    by_id, words = defaultdict(float), defaultdict(set)
    for t, number, text in kept:
        if number != "x":
            by_id[number] = max(by_id[number], ranks[t])
            for word in re.findall("[A-Za-z]+", text):
                words[word].add(number)
    want = {
        (word, i + 1, n, round(by_id[n], 9))
        for word, ids in words.items() for i, n in enumerate(sorted(ids, key=lambda n: (-round(by_id[n], 12), n))[:10])
    }
    assert {(r.word, r.position, r.page_id, round(r.rank, 9)) for r in best_pages_of_words(dump).collect()} == want
