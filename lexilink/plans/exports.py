"""Jobs that store results: text exports, typed tables and quarantine tables.

Each job computes a result with the job of the same name in the other plan
modules and writes it under ``out``:

* term-score text files refuse to run when their folder exists;
* ranked text files are rewritten in position order;
* rows a layout cannot carry, and lines a parser cannot read, go to a
  ``quarantine`` table next to the result instead of failing the job.

Every job returns a small dict of counts taken from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.operators import retrieval as R
from lexilink.operators import wiki as K
from lexilink.operators.ranking import with_position
from lexilink.plans import corpus, linkrank, maintenance, stored, wiki
from lexilink.session import cut_lineage, load_table
from lexilink.sources import stored as S
from lexilink.sources.termindex import write_term_index


def _rows(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    return (spark.read.text(path) if fmt == "text" else spark.read.parquet(path)).count()


def export_doc_word_count(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write ``term#####document<TAB>count`` lines; refuses an existing ``out``."""
    S.write_term_scores(corpus.doc_word_count(spark, data_dir), out, "count", mode="error")
    return {"lines": _rows(spark, out, "text")}


def export_term_frequency(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write ``term#####document<TAB>wf`` lines; refuses an existing ``out``."""
    S.write_term_scores(corpus.term_frequency(spark, data_dir), out, "wf", mode="error")
    return {"lines": _rows(spark, out, "text")}


def store_tfidf_index(spark: SparkSession, data_dir: str, out: str, ratio: str = "floor") -> dict:
    """Write the weights table and the index table, the index range-sorted by term.

    ``sources.termindex.lookup_terms`` reads single terms of it without the rest.
    """
    index = corpus.index_of(spark, data_dir, ratio)
    index.select("term", "doc_name", "wf").write.mode("overwrite").parquet(f"{out}/weights")
    write_term_index(index.select("term", "doc_name", "tf", "df", "idf", "tfidf"), f"{out}/index")
    return {"weights": _rows(spark, f"{out}/weights"), "index": _rows(spark, f"{out}/index")}


def read_stored_index(spark: SparkSession, path: str) -> DataFrame:
    """A stored index table, for searches that read only the terms they need."""
    return spark.read.parquet(path)


def export_term_counts_text(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write exportable count lines as text and the other counts to ``out/quarantine``."""
    counts = R.term_counts(corpus.lines_of(spark, data_dir)).cache()
    corpus.term_count_lines(counts).select("line").write.mode("error").text(f"{out}/lines")
    corpus.unexportable_term_counts(counts).write.mode("overwrite").parquet(f"{out}/quarantine")
    counts.unpersist()
    return {"lines": _rows(spark, f"{out}/lines", "text"), "quarantined": _rows(spark, f"{out}/quarantine")}


def store_parsed_index(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the typed stored index and its malformed lines (``src_file, byte_pos, line``)."""
    lines = load_table(spark, data_dir, "index_lines")
    S.parse_term_scores(lines).write.mode("overwrite").parquet(f"{out}/index")
    S.malformed_term_scores(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return {"rows": _rows(spark, f"{out}/index"), "quarantined": _rows(spark, f"{out}/quarantine")}


def store_parsed_hits(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the typed stored hits and their malformed lines."""
    lines = load_table(spark, data_dir, "hit_lines")
    S.parse_doc_scores(lines).write.mode("overwrite").parquet(f"{out}/hits")
    S.malformed_doc_scores(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return {"rows": _rows(spark, f"{out}/hits"), "quarantined": _rows(spark, f"{out}/quarantine")}


def export_stored_search(spark: SparkSession, data_dir: str, out: str, query: str = stored.DEFAULT_QUERY) -> dict:
    """Write the hits of a query over the stored index as ``document<TAB>score`` lines."""
    lines = load_table(spark, data_dir, "index_lines")
    hits = R.search(S.parse_term_scores(lines), query, value_col="value", fold_case=True)
    S.doc_score_lines(hits).select("line").write.mode("overwrite").text(out)
    return {"hits": _rows(spark, out, "text"), "skipped_malformed": S.malformed_term_scores(lines).count()}


def export_ranked_hits(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Rewrite the stored hits, ranked, as one ``document<TAB>score`` text file in position order."""
    S.write_doc_scores(stored.rank_stored_hits(spark, data_dir), out, single_file=True)
    return {"lines": _rows(spark, out, "text")}


def export_wiki_postings(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Rewrite the page index as ``word<TAB>ids`` lines, sorted by word within each file.

    The lists are stored in segments first, which are joined only for their line.
    """
    segments = cut_lineage(K.posting_segments(wiki.dump_of(spark, data_dir)))
    S.write_postings(wiki.postings_lines(K.joined_segments(segments)), out)
    return {"lines": _rows(spark, out, "text")}


def export_sorted_page_ranks(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Rewrite the saved state's pages as ``title<TAB>rank`` lines in position order."""
    S.write_doc_scores(linkrank.sort_page_ranks(spark, data_dir), out, name_col="title", value_col="rank")
    return {"lines": _rows(spark, out, "text")}


def export_rank_state(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the saved state as a key/value SequenceFile."""
    S.write_state(load_table(spark, data_dir, "rank_state"), out)
    return {"rows": S.read_state(spark, out).count()}


def rank_and_export_dump(spark: SparkSession, data_dir: str, out: str, steps: int = linkrank.STEPS) -> dict:
    """Rank the dump with a stored run under ``out/run`` and write ``title<TAB>rank`` lines to ``out/ranks``."""
    ranks = linkrank.rank_dump(spark, data_dir, steps, store=f"{out}/run")
    ranked = with_position(ranks, R.tie_key("rank", 12).desc(), F.col("title").asc())
    S.write_doc_scores(ranked, f"{out}/ranks", name_col="title", value_col="rank")
    return {"lines": _rows(spark, f"{out}/ranks", "text")}


def store_seeded_graph(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the seeded node rows of the dump so iterations can start from them."""
    linkrank.wiki_link_graph(spark, data_dir).write.mode("overwrite").parquet(out)
    return {"rows": _rows(spark, out)}


def store_dump_audit(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the audit of every line and the lines that are not usable to ``out/quarantine``."""
    audit = wiki.wiki_dump_audit(spark, data_dir)
    audit.write.mode("overwrite").parquet(f"{out}/audit")
    stored_audit = spark.read.parquet(f"{out}/audit")
    stored_audit.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")
    return {"lines": stored_audit.count(), "quarantined": _rows(spark, f"{out}/quarantine")}


def store_corpus_problems(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the problem paths of the corpus to a quarantine table."""
    maintenance.load_corpus_validate(spark, data_dir).write.mode("overwrite").parquet(out)
    return {"quarantined": _rows(spark, out)}


def store_refreshed_index(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the TF-IDF index after the change feed, range-sorted by term."""
    write_term_index(maintenance.incremental_tfidf_refresh(spark, data_dir), out)
    return {"index": _rows(spark, out)}
