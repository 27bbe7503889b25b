"""Lookups in a sorted index, and spelling suggestions against a comparison with every term."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lexilink.functions.text import python_query_words
from lexilink.operators.spelling import closest_terms
from lexilink.plans import corpus
from lexilink.session import load_table
from lexilink.sources.termindex import check_skipped, groups_without, lookup_terms, rows_scanned, write_term_index


def test_lookup_skips_groups_without_the_terms(spark, scratch):
    rows = [(f"t{t:03}", f"d{d}", float(t)) for t in range(300) for d in range(1 + 40 * (t == 7))]
    index = spark.createDataFrame(rows, "term string, doc_name string, tfidf double")
    write_term_index(index, scratch + "/index", group_rows=20)
    asked = ["T007", "t007", "", "t299", "nothing"]
    found = lookup_terms(spark, scratch + "/index", asked)
    assert {tuple(r) for r in found.collect()} == {r for r in rows if r[0] in ("t007", "t299")}
    groups, rows_without = groups_without(spark, scratch + "/index", asked)
    assert groups >= 10 and rows_scanned(found) <= len(rows) - rows_without < 150
    assert check_skipped(spark, scratch + "/index", asked) == groups
    assert lookup_terms(spark, scratch + "/index", []).count() == lookup_terms(spark, scratch + "/index", ["", "x"]).count() == 0
    assert lookup_terms(spark, scratch + "/index", [f"t{t:03}" for t in range(100)]).count() == 140


def test_job_finds_the_rows_of_the_index(spark, sf0001):
    asked = ["Shen", ",", "shen", "nothing such"]
    want = corpus.tfidf_index(spark, sf0001).filter(F.col("term").isin("shen", ",")).select("term", "doc_name", "tfidf")
    assert {tuple(r) for r in corpus.stored_index_term_lookup(spark, sf0001, asked).collect()} == {tuple(r) for r in want.collect()}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        if min(row) > 2:  # too far apart already
            return 3
    return row[-1]


def brute(words, terms):
    found = {}
    for word in words:
        near = [(distance(word, t), -df, t.encode(), t) for t, df in terms if abs(len(word) - len(t)) < 3 and re.fullmatch(r"\w+", t)]
        best = min((n for n in near if n[0] <= 2), default=None)
        if best:
            found[word] = (best[3], best[0])
    return found


def test_closest_terms(spark):
    rng = random.Random(2)
    terms = {"".join(rng.choices("abé漢", k=rng.choice([1, 2, 3, 5, 9, 11, 13, 14, 30]))): rng.randrange(9) for _ in range(300)}
    terms |= {"x" * 400: 1, "don't": 5, "😀": 3}
    words = {"", "a", "x" * 401 + "y", "x" * 397, "zzzzzz", "b'"}
    for term in list(terms)[:150]:
        word = list(term)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choices("abé漢z", k=rng.randrange(2))
        words.add("".join(word))
    asked = spark.createDataFrame([(w,) for w in words], "word string")
    known = spark.createDataFrame(list(terms.items()), "term string, df long")
    assert {r.word: (r.suggestion, r.distance) for r in closest_terms(asked, known).collect()} == brute(words, terms.items())


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_suggestions_for_logged_queries(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    terms = {r.term: r.df for r in corpus.document_frequency(spark, data_dir).collect()}
    used = {}
    for row in load_table(spark, data_dir, "search_queries").select("query_id", "query").collect():
        for word in python_query_words(row.query):
            used.setdefault(word, set()).add(row.query_id)
    words = {w: len(ids) for w, ids in used.items() if w not in terms}
    best = brute(words, terms.items())
    want = {(w, n, *best.get(w, (None, None))) for w, n in words.items()}
    assert {tuple(r) for r in corpus.query_spelling_suggestions(spark, data_dir).collect()} == want
