"""Keyword retrieval: term counts, TF-IDF weighting, inverted lists and search.

Weights follow the log-scaled scheme of the stored index:

* ``wf = 1 + log10(tf)`` for a term that occurs ``tf`` times in a document;
* ``idf = log10(1 + N div df)``, the ratio truncated to an integer, or with
  ``ratio="real"`` the real-valued ``log10(1 + N / df)``;
* ``tfidf = wf * idf``, with no length normalization.

Document frequency comes from an aggregate joined back on ``term`` rather than
a window over ``term``, so a term held by most documents is counted with
map-side partial aggregation and its join side can be split by adaptive skew
handling instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexilink.functions.text import python_query_words, query_words, terms
from lexilink.operators.blocksearch import best_matches, block_postings
from lexilink.operators.ranking import top_k, with_position


def tokenize(lines: DataFrame, keep: Sequence[str], text_col: str = "line") -> DataFrame:
    """One row per term occurrence: the ``keep`` columns, ``pos`` in the line and ``term``."""
    return lines.select(*keep, F.posexplode(terms(text_col)).alias("pos", "term")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def term_counts(lines: DataFrame, doc: Column | str = "doc_name", text_col: str = "line") -> DataFrame:
    """``term, doc_name, count``: occurrences of each term in each document."""
    doc_col = F.col(doc) if isinstance(doc, str) else doc
    tokens = lines.select(doc_col.alias("doc_name"), F.explode(terms(text_col)).alias("term"))
    return tokens.groupBy("term", "doc_name").agg(F.count(F.lit(1)).alias("count"))


def folded_term_counts(lines: DataFrame) -> DataFrame:
    """``term, doc_name, tf`` with document names lowercased, so names differing in case merge."""
    return term_counts(lines, F.lower(F.col("doc_name"))).withColumnRenamed("count", "tf")


def term_weights(counts: DataFrame, tf_col: str = "tf") -> DataFrame:
    """Add ``wf = 1 + log10(tf)`` (0 for a zero count)."""
    tf = F.col(tf_col)
    return counts.withColumn("wf", F.when(tf > 0, F.log10(tf) + 1.0).otherwise(F.lit(0.0)))


def document_frequency(counts: DataFrame) -> DataFrame:
    """``term, df``: the number of documents holding each term, from ``term, doc_name, tf`` rows.

    Counting rows with ``tf > 0`` (every row) keeps ``tf`` in the plan, so this
    branch and the weights branch share one shuffle of the term counts and the
    corpus is tokenized once.
    """
    return counts.groupBy("term").agg(F.count(F.when(F.col("tf") > 0, 1)).alias("df"))


def inverse_document_frequency(freq: DataFrame, n_docs: DataFrame, ratio: str = "floor") -> DataFrame:
    """Add ``idf`` to ``term, df`` rows given the one-row ``n_docs`` table.

    ``ratio="floor"`` truncates ``N / df`` to an integer before the logarithm, as
    the stored index does; ``ratio="real"`` keeps the real quotient.
    """
    if ratio not in ("floor", "real"):
        raise ValueError(f"ratio must be 'floor' or 'real', not {ratio!r}")
    # The corpus size is a single row, so broadcasting it is always bounded.
    with_n = freq.crossJoin(F.broadcast(n_docs.select("n_docs")))
    if ratio == "floor":
        quotient = F.expr("n_docs div df").cast("double")
    else:
        quotient = F.col("n_docs").cast("double") / F.col("df")
    return with_n.withColumn("idf", F.log10(quotient + 1.0)).drop("n_docs")


def tfidf_index(lines: DataFrame, n_docs: DataFrame, ratio: str = "floor") -> DataFrame:
    """``term, doc_name, tf, wf, df, idf, tfidf`` over lowercased document names."""
    return weighted_index(term_weights(folded_term_counts(lines)), n_docs, ratio)


def weighted_index(counts: DataFrame, n_docs: DataFrame, ratio: str = "floor") -> DataFrame:
    """The index of term counts that carry their ``wf`` already."""
    idf = inverse_document_frequency(document_frequency(counts), n_docs, ratio)
    return counts.join(idf, "term").withColumn("tfidf", F.col("wf") * F.col("idf"))


def match_terms(
    index: DataFrame, words: Sequence[str], term_col: str = "term", fold_case: bool = True
) -> DataFrame:
    """Index rows whose term equals one of the (already lowercased) ``words``.

    With ``fold_case`` the stored term is lowercased before the comparison. An
    index built here holds lowercase terms already, and then the literal word
    list reaches the Parquet scan of a term-sorted index and skips row groups.
    """
    if not words:
        return index.limit(0)
    term = F.col(term_col)
    return index.filter((F.lower(term) if fold_case else term).isin(list(words)))


def search(
    index: DataFrame,
    query: str,
    doc_col: str = "doc_name",
    value_col: str = "tfidf",
    fold_case: bool = False,
) -> DataFrame:
    """``doc_name, score``: the summed weights of the query's words per matching document."""
    words = python_query_words(query)
    matched = match_terms(index, words, fold_case=fold_case)
    return matched.groupBy(F.col(doc_col).alias("doc_name")).agg(F.sum(value_col).alias("score"))


def tie_key(value: Column | str, decimals: int = 9) -> Column:
    """Ordering key of a summed score: rounded to ``decimals`` so that sums equal in
    exact arithmetic, which can differ in the last bit with summation order, tie."""
    return F.round(F.col(value) if isinstance(value, str) else value, decimals)


def rank_hits(hits: DataFrame, summed: bool = True, k: int | None = None) -> DataFrame:
    """``position, doc_name, score``: one row per document, best score first, ties by name.

    ``summed`` marks scores that are sums, whose ties are judged on ``tie_key``;
    stored scores are compared exactly. With ``k`` only the first rows are found,
    without sorting the others.
    """
    best = hits.groupBy("doc_name").agg(F.max("score").alias("score"))
    key = tie_key("score") if summed else F.col("score")
    order = key.desc(), F.col("doc_name").asc()
    ranked = with_position(best, *order) if k is None else top_k(best, k, *order)
    return ranked.select("position", "doc_name", "score")


def distinct_queries(queries: DataFrame) -> DataFrame:
    """``query_id, query, words`` for each logged query id with a query; repeats count once."""
    one = queries.filter(F.col("query").isNotNull()).groupBy("query_id").agg(F.first("query").alias("query"))
    return one.withColumn("words", query_words("query"))


def word_sets(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``query_id, key_id`` of every logged query and ``key_id, term`` of every distinct set of words.

    The log holds very frequent queries, so work is done once for each set of
    words; sets are numbered densely, so that rows carry a number, not a list.
    """
    asked = distinct_queries(queries).withColumn("key", F.array_sort("words"))
    keys = with_position(asked.select("key").distinct(), F.col("key").asc(), name="key_id")
    ids = asked.select("query_id", "key").join(keys, "key").select("query_id", "key_id")
    return ids, keys.select("key_id", F.explode("key").alias("term"))


def batch_search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, position, doc_name, score``: the ``k`` best documents of every logged query.

    ``index`` has term, doc_name and tfidf. To search it again and again, pass
    the result of ``blocksearch.block_postings`` instead.
    """
    ids, wanted = word_sets(queries)
    best = best_matches(index if "block" in index.columns else block_postings(index), wanted, k)
    return ids.join(best, "key_id").select("query_id", "position", "doc_name", "score")


def postings(counts: DataFrame) -> DataFrame:
    """``term, docs, n_docs``: the distinct documents holding each term, ascending."""
    pairs = counts.select("term", "doc_name").distinct()
    return pairs.groupBy("term").agg(
        F.sort_array(F.collect_list("doc_name")).alias("docs"), F.count(F.lit(1)).alias("n_docs")
    )
