"""Jobs over the query log and relevance judgments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from lexilink.operators import querylog as Q
from lexilink.operators import retrieval as R
from lexilink.plans.corpus import index_of, lines_of, n_docs_of
from lexilink.session import cut_lineage, load_table


def queries_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "search_queries")


def judgments_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "judgments")


def query_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct queries, users and blank queries per hour they were asked."""
    return Q.hourly_volume(queries_of(spark, data_dir))


def top_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most used query words."""
    return Q.top_words(queries_of(spark, data_dir), 100)


def approx_query_word_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query words used by at least half a percent of the distinct queries."""
    return Q.heavy_hitter_words(queries_of(spark, data_dir), 0.005)


def query_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup table of a search box: the five most frequent queries for everything typed so far."""
    return Q.completions(queries_of(spark, data_dir))


def judgment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query and document pairs graded by several assessors, with their grade spread."""
    return Q.judgment_agreement(judgments_of(spark, data_dir)).select(
        "query_id", "doc_name", "n_assessors", "min_grade", "max_grade", "agree"
    )


def judged_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best corpus documents of every judged query; others are not searched for."""
    judged = judgments_of(spark, data_dir).select("query_id").distinct()
    return R.batch_search(index_of(spark, data_dir), queries_of(spark, data_dir).join(judged, "query_id", "left_semi"), k=10)
