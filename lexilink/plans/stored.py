"""Jobs over stored text outputs: index and hit files, and saved link-rank states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexilink.functions.text import python_query_words
from lexilink.operators import retrieval as R
from lexilink.session import load_table, scratch_path
from lexilink.sources import stored as S

DEFAULT_QUERY = "the eran shen"


def parse_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every well-formed stored index line."""
    return S.parse_term_scores(load_table(spark, data_dir, "index_lines"))


def parse_hit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every well-formed stored hit line."""
    return S.parse_doc_scores(load_table(spark, data_dir, "hit_lines"))


def match_query_terms(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Stored index entries whose term, lowercased, is a word of the query."""
    rows = parse_index_lines(spark, data_dir)
    return R.match_terms(rows, python_query_words(query), fold_case=True)


def search_stored_index(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Summed values per document of the stored index lines matching the query."""
    return R.search(parse_index_lines(spark, data_dir), query, value_col="value", fold_case=True)


def rank_stored_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hits, one row per document with its best score, ranked."""
    return R.rank_hits(parse_hit_lines(spark, data_dir).select("doc_name", "score"), summed=False)


def export_hits_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked stored hits as ``document<TAB>score`` lines."""
    ranked = rank_stored_hits(spark, data_dir)
    return S.doc_score_lines(ranked).select("position", "line")


def export_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved link-rank state rows as ``key, value`` text pairs."""
    return S.state_pairs(load_table(spark, data_dir, "rank_state"))


def load_rank_state_file(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the saved state as a key/value file and read it back into typed rows."""
    target = path or scratch_path(spark, "rank-state-file")
    S.write_state(load_table(spark, data_dir, "rank_state"), target)
    return S.read_state(spark, target)

