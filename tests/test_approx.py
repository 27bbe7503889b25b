"""Approximate reports checked against exact brute-force answers and their stated bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexilink.functions.text import terms
from lexilink.operators import retrieval as R
from lexilink.plans import corpus, querylog


def test_vocabulary_estimate_within_two_percent(spark, sf001):
    row = corpus.approx_distinct_terms(spark, sf001).first()
    lines = corpus.lines_of(spark, sf001)
    exact = lines.select(F.explode(terms("line")).alias("t")).distinct().count()
    occurrences = lines.select(F.explode(terms("line"))).count()
    assert abs(row.n_terms - exact) <= 0.02 * exact
    assert row.n_occurrences == occurrences


def test_length_quantiles_hit_their_rank_bounds(spark, sf001):
    row = corpus.approx_document_length_quantiles(spark, sf001).first()
    counts = R.term_counts(corpus.lines_of(spark, sf001)).groupBy("doc_name").agg(F.sum("count").alias("n"))
    names = corpus.lines_of(spark, sf001).select("doc_name").distinct()
    lengths = sorted(r.n or 0 for r in names.join(counts, "doc_name", "left").collect())
    n = len(lengths)
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i for i, v in enumerate(lengths, start=1) if v == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_df_terms_meet_the_bounds(spark, sf001):
    got = {r.term: r.df for r in corpus.approx_top_df_terms(spark, sf001).collect()}
    exact = {r.term: r.df for r in corpus.document_frequency(spark, sf001).collect()}
    hundredth = sorted(exact.values(), reverse=True)[99]
    assert len(got) <= 100
    assert all(exact[t] >= 0.9 * hundredth and abs(df - exact[t]) <= 0.02 * exact[t] for t, df in got.items())
    assert {t for t, df in exact.items() if df > 1.1 * hundredth} <= set(got)


def test_heavy_hitter_words_meet_the_bounds(spark, sf001):
    got = {r.word: r.share for r in querylog.approx_query_word_heavy_hitters(spark, sf001).collect()}
    queries = querylog.queries_of(spark, sf001)
    asked = R.distinct_queries(queries)
    total = asked.count()
    usage = {r.word: r.n / total for r in asked.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {w for w, s in usage.items() if s >= 0.005} <= set(got)
    assert all(usage[w] >= 0.004 and abs(s - usage[w]) <= 0.0005 for w, s in got.items())
