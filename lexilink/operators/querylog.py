"""Query-log analytics: volumes, popular words and assessor agreement.

A redelivered log row repeats its ``query_id``; every count here is over
distinct ids. Rows count in the hour they were asked, however late they were
logged, so no watermark can drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexilink.functions.text import query_words, typed_words, utc_hour
from lexilink.operators.ranking import top_k, top_k_per_group


def unique_queries(queries: DataFrame) -> DataFrame:
    """One row per ``query_id`` (redelivered copies are identical rows)."""
    return queries.select("query_id", "user_id", "query", "asked_at").distinct()


def hourly_volume(queries: DataFrame) -> DataFrame:
    """``hour, n_queries, n_users, n_blank`` per UTC hour of ``asked_at``."""
    rows = unique_queries(queries).withColumn("hour", utc_hour("asked_at"))
    blank = F.col("query").isNull() | F.col("query").rlike("^ *$")
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.when(blank, 1)).alias("n_blank"),
    )


def word_usage(queries: DataFrame) -> DataFrame:
    """``word, n_queries``: distinct logged queries using each word."""
    asked = unique_queries(queries).filter(F.col("query").isNotNull())
    words = asked.select("query_id", F.explode(query_words("query")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n_queries"))


def top_words(queries: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most used query words, ties by word."""
    return top_k(word_usage(queries), k, F.col("n_queries").desc(), F.col("word").asc()).select(
        "position", "word", "n_queries"
    )


def heavy_hitter_words(queries: DataFrame, min_share: float = 0.005) -> DataFrame:
    """``word, share`` for words used by at least ``min_share`` of the distinct queries.

    Word counts are exact: a keyed count with map-side combining costs no more
    than merging sketches, and exact shares meet every error bound.
    """
    asked = unique_queries(queries).filter(F.col("query").isNotNull())
    total = asked.agg(F.count(F.lit(1)).alias("_total"))
    usage = word_usage(queries).crossJoin(F.broadcast(total))
    shares = usage.select("word", (F.col("n_queries") / F.col("_total")).alias("share"))
    return shares.filter(F.col("share") >= min_share)


def completions(queries: DataFrame, k: int = 5) -> DataFrame:
    """``typed, position, completion, n_queries``: for every beginning of a logged query the ``k`` most frequent ones.

    Queries are compared in lower case with single spaces between words. Equal
    ones are counted before their beginnings are made, and each beginning is cut
    to ``k`` queries before the shuffle, so a first letter that a third of all queries
    share stays small.
    """
    asked = queries.filter(F.col("query").isNotNull()).select("query_id", "query").distinct()
    forms = asked.select(F.array_join(typed_words("query"), " ").alias("completion")).filter("completion != ''")
    counted = forms.groupBy("completion").agg(F.count(F.lit(1)).alias("n_queries"))
    ends = F.explode(F.sequence(F.lit(1), F.length("completion")))
    typed = counted.select("*", ends.alias("_end")).withColumn("typed", F.substring("completion", F.lit(1), F.col("_end")))
    best = top_k_per_group(typed, ["typed"], k, F.desc("n_queries"), F.asc("completion"))
    return best.select("typed", "position", "completion", "n_queries")


def unique_judgments(judgments: DataFrame) -> DataFrame:
    """One row per ``judgment_id`` (repeated rows are identical)."""
    return judgments.select("judgment_id", "query_id", "doc_name", "assessor_id", "grade").distinct()


def judgment_agreement(judgments: DataFrame) -> DataFrame:
    """Pairs graded by two or more assessors, with the spread of their grades."""
    pairs = unique_judgments(judgments).groupBy("query_id", "doc_name").agg(
        F.count_distinct("assessor_id").alias("n_assessors"),
        F.min("grade").alias("min_grade"),
        F.max("grade").alias("max_grade"),
    )
    return pairs.filter(F.col("n_assessors") >= 2).withColumn(
        "agree", F.col("min_grade") == F.col("max_grade")
    )
