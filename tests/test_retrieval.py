"""TF-IDF weighting, search and ranking on a small corpus worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexilink.operators import retrieval as R
from lexilink.operators.ranking import top_k_per_group, with_position
from lexilink.plans import corpus
from lexilink.sources.corpus import distinct_lines

# Five made-up documents; e.txt is empty but counts in N.
DOCS = [
    ("a.txt", "Hadoop is yellow hadoop"),
    ("b.txt", "yellow Hadoop"),
    ("b.txt", "is an elephant."),
    ("c.txt", "Spark is fast"),
    ("d.txt", "spark is fast"),
]


@pytest.fixture()
def small(spark):
    lines = spark.createDataFrame(DOCS, "doc_name string, line string")
    n_docs = spark.createDataFrame([(5,)], "n_docs bigint")
    return lines, n_docs


def _index(small, ratio="floor"):
    lines, n_docs = small
    return {(r.term, r.doc_name): r.tfidf for r in R.tfidf_index(lines, n_docs, ratio).collect()}


def test_index_values(small):
    idx = _index(small)
    assert len(idx) == 15
    for term in (".", "an", "elephant"):
        assert idx[(term, "b.txt")] == pytest.approx(0.778151, abs=1e-6)
    assert idx[("hadoop", "a.txt")] == pytest.approx(0.620749, abs=1e-6)
    assert idx[("hadoop", "b.txt")] == pytest.approx(0.477121, abs=1e-6)
    assert idx[("is", "c.txt")] == pytest.approx(0.301030, abs=1e-6)


def test_real_ratio(small):
    idx = _index(small, "real")
    assert idx[("hadoop", "a.txt")] == pytest.approx(0.707849, abs=1e-6)
    assert idx[("is", "d.txt")] == pytest.approx(0.352183, abs=1e-6)
    with pytest.raises(ValueError):
        R.inverse_document_frequency(small[0], small[1], "nope")


def _search(small, query):
    lines, n_docs = small
    ranked = R.rank_hits(R.search(R.tfidf_index(lines, n_docs), query))
    return [(r.position, r.doc_name, round(r.score, 6)) for r in ranked.orderBy("position").collect()]


def test_search_ranks_and_breaks_ties_by_name(small):
    assert _search(small, "yellow Hadoop") == [(1, "a.txt", 1.09787), (2, "b.txt", 0.954243)]
    assert _search(small, "HADOOP yellow hadoop") == _search(small, "yellow Hadoop")
    assert _search(small, "spark") == [(1, "c.txt", 0.477121), (2, "d.txt", 0.477121)]
    for query in ("elephant.", "zebra", ""):
        assert _search(small, query) == []


def test_counts_sum_to_tokens(small):
    lines, _ = small
    n_tokens = lines.select(F.explode(R.terms("line"))).count()
    assert R.term_counts(lines).agg(F.sum("count")).first()[0] == n_tokens


def test_with_position_is_a_total_order_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("score"), F.col("id").cast("string").alias("name")
    )
    ranked = with_position(df, F.col("score").desc(), F.col("name").asc()).orderBy("position").collect()
    want = sorted(((r.score, r.name) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [r.position for r in ranked] == list(range(1, 5001))
    assert [(r.score, r.name) for r in ranked] == want


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("g", i, str(i)) for i in range(20)] + [("h", 1, "x")], "g string, v int, n string")
    out = top_k_per_group(df, ["g"], 3, F.col("v").desc(), F.col("n").asc()).collect()
    assert sorted((r.g, r.position, r.v) for r in out) == [("g", 1, 19), ("g", 2, 18), ("g", 3, 17), ("h", 1, 1)]


def test_batch_search_scores_repeated_queries_once(spark, small):
    lines, n_docs = small
    index = R.tfidf_index(lines, n_docs)
    queries = spark.createDataFrame(
        [(1, "yellow Hadoop"), (2, "hadoop YELLOW"), (3, None), (1, "yellow Hadoop"), (4, "spark")],
        "query_id bigint, query string",
    )
    out = R.batch_search(index, queries, k=10).collect()
    by_q = {}
    for r in out:
        by_q.setdefault(r.query_id, []).append((r.position, r.doc_name))
    assert sorted(by_q[1]) == sorted(by_q[2]) == [(1, "a.txt"), (2, "b.txt")]
    assert sorted(by_q[4]) == [(1, "c.txt"), (2, "d.txt")]
    assert 3 not in by_q


def test_search_with_the_real_ratio_adds_the_weights_of_that_index(spark, sf0001):
    real = corpus.tfidf_index_real_ratio(spark, sf0001).filter(F.col("term").isin("eran", "shen"))
    want = {r.doc_name: round(r.s, 9) for r in real.groupBy("doc_name").agg(F.sum("tfidf").alias("s")).collect()}
    assert {r.doc_name: round(r.score, 9) for r in corpus.search_corpus(spark, sf0001, "eran shen", ratio="real").collect()} == want


def test_tasks_of_lines_do_not_grow_with_the_corpus(spark):
    rows = [(f"/d{i % 9}", i, "word " * 20) for i in range(300)]
    table = spark.createDataFrame(rows + rows[:50], "path string, byte_pos long, line string")
    lines = distinct_lines(table, task_bytes=1000)
    assert lines.rdd.getNumPartitions() == 36  # 350 lines of 100 bytes
    assert sorted(map(tuple, lines.collect())) == sorted(rows)
