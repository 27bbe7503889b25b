"""Phrase search, query completions, link repairs and late answers on small rows made for the tests."""

from __future__ import annotations

import random
from lexilink.operators.querylog import completions
from lexilink.operators.wiki import meant_pages


def test_completions_of_odd_queries(spark):
    queries = [(1, "Ab c"), (1, "Ab c"), (2, "ab  c "), (3, "a"), (4, None), (5, "  "), (6, "\U0001f600x")]
    got = {(r.typed, r.position): (r.completion, r.n_queries) for r in completions(spark.createDataFrame(queries, "query_id long, query string"), 2).collect()}
    assert got == {
        ("a", 1): ("ab c", 2), ("a", 2): ("a", 1), ("ab", 1): ("ab c", 2), ("ab ", 1): ("ab c", 2), ("ab c", 1): ("ab c", 2),
        ("\U0001f600", 1): ("\U0001f600x", 1), ("\U0001f600x", 1): ("\U0001f600x", 1),
    }


def test_meant_pages(spark):
    titles = spark.createDataFrame([("Red Fox",), ("red fox",), ("RED DEN",)], "title string")
    meant = {"Red Fox|foxes": "Red Fox", " red fox #Den|x": "red fox", "RED fox": "Red Fox", "red den": "RED DEN", "#Den": None, "": None}
    got = meant_pages(spark.createDataFrame([(t,) for t in meant], "target string"), titles)
    assert {r.target: r.page for r in got.collect()} == meant
