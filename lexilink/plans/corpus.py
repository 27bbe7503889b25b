"""Jobs over the document corpus: counts, weights, the TF-IDF index and search.

Each job takes a session and the folder holding the corpus tables
(``corpus_files``: the listing, ``corpus_lines``: one row per text line) and
returns one lazy DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.functions.text import base_name, is_hidden
from lexilink.operators import retrieval as R
from lexilink.operators import similarity as S
from lexilink.operators.blocksearch import best_matches, block_postings
from lexilink.operators.hitlines import best_lines
from lexilink.operators.phrases import phrase_search
from lexilink.operators.ranking import top_k, top_k_per_group
from lexilink.operators.spelling import suggest_for_unmatched
from lexilink.operators.validation import UNEXPORTABLE_NAME
from lexilink.session import cut_lineage, load_table, scratch_path
from lexilink.sources.corpus import corpus_lines, corpus_paths, corpus_size as count_paths
from lexilink.sources.termindex import check_skipped, lookup_terms, write_term_index

DEFAULT_QUERY = "the eran shen"
DEFAULT_TERMS = ("the", "eran", "shen")

def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visible corpus lines with their document names."""
    return corpus_lines(load_table(spark, data_dir, "corpus_lines"))


def n_docs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row table: the corpus size N, every distinct listed path counted."""
    return count_paths(load_table(spark, data_dir, "corpus_files"))


def index_of(spark: SparkSession, data_dir: str, ratio: str = "floor") -> DataFrame:
    """The TF-IDF index over lowercased document names."""
    return R.tfidf_index(lines_of(spark, data_dir), n_docs_of(spark, data_dir), ratio)


def doc_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each term in each document, document names as given."""
    return R.term_counts(lines_of(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scaled term frequency per term and lowercased document name."""
    counts = R.term_weights(R.folded_term_counts(lines_of(spark, data_dir)))
    return counts.select("term", "doc_name", "tf", "wf")


def tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every term in every document, truncated ratio."""
    return index_of(spark, data_dir).select("term", "doc_name", "tf", "df", "idf", "tfidf")


def tfidf_index_real_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of every term in every document, real-valued ratio."""
    return index_of(spark, data_dir, ratio="real").select("term", "doc_name", "tfidf")


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listed paths, with how many are empty and how many hidden."""
    paths = corpus_paths(load_table(spark, data_dir, "corpus_files"))
    return paths.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("n_empty"),
        F.count(F.when(is_hidden("doc_name"), 1)).alias("n_hidden"),
    )


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term occurrence of every line, with its place in the line."""
    return R.tokenize(lines_of(spark, data_dir), ["path", "byte_pos"]).select(
        "path", "byte_pos", "pos", "term"
    )


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lowercased documents holding each term."""
    return R.document_frequency(R.folded_term_counts(lines_of(spark, data_dir)))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and smoothed, truncated-ratio IDF of each term."""
    freq = R.document_frequency(R.folded_term_counts(lines_of(spark, data_dir)))
    return R.inverse_document_frequency(freq, n_docs_of(spark, data_dir)).select("term", "df", "idf")


def term_collection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences, document frequency and IDF of every term."""
    counts = R.folded_term_counts(lines_of(spark, data_dir))
    stats = counts.groupBy("term").agg(
        F.sum("tf").alias("occurrences"), F.count(F.lit(1)).alias("df")
    )
    return R.inverse_document_frequency(stats, n_docs_of(spark, data_dir)).select(
        "term", "occurrences", "df", "idf"
    )


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, term occurrences and distinct terms per document, listed empty documents included."""
    lines = lines_of(spark, data_dir)
    per_term = R.term_counts(lines)
    term_stats = per_term.groupBy("doc_name").agg(
        F.sum("count").alias("n_terms"), F.count(F.lit(1)).alias("n_distinct_terms")
    )
    line_stats = lines.groupBy("doc_name").agg(F.count(F.lit(1)).alias("n_lines"))
    listed = (
        load_table(spark, data_dir, "corpus_files")
        .select(base_name("path").alias("doc_name"))
        .filter(~is_hidden("doc_name"))
    )
    names = listed.union(lines.select("doc_name")).distinct()
    joined = names.join(line_stats, "doc_name", "left").join(term_stats, "doc_name", "left")
    return joined.select(
        "doc_name",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        F.coalesce("n_distinct_terms", F.lit(0)).cast("bigint").alias("n_distinct_terms"),
    )


def corpus_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term, the sorted distinct documents (names as given) holding it."""
    return R.postings(R.term_counts(lines_of(spark, data_dir)))


def top_terms_per_document(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` terms of highest TF-IDF weight in each lowercased document."""
    index = index_of(spark, data_dir).select("doc_name", "term", "tfidf")
    best = top_k_per_group(index, ["doc_name"], k, F.col("tfidf").desc(), F.col("term").asc())
    return best.select("doc_name", "position", "term", "tfidf")


def search_corpus(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, k: int | None = None,
                  ratio: str = "floor") -> DataFrame:
    """Ranked TF-IDF hits of one keyword query over the raw corpus, or only the best ``k``; ``ratio`` as in ``index_of``."""
    return R.rank_hits(R.search(index_of(spark, data_dir, ratio), query), k=k)


def batch_search_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of every logged query."""
    queries = load_table(spark, data_dir, "search_queries")
    return R.batch_search(index_of(spark, data_dir), queries, k=10)


def stored_index_term_lookup(spark: SparkSession, data_dir: str, terms: Iterable[str] = DEFAULT_TERMS) -> DataFrame:
    """The postings of given terms, read from a stored index without reading it all.

    The whole index is stored sorted by term first; the job fails if the lookup
    reads row groups that hold only other terms.
    """
    terms, path = list(terms), scratch_path(spark, "term-index")
    write_term_index(tfidf_index(spark, data_dir), path)
    check_skipped(spark, path, terms)
    return lookup_terms(spark, path, terms).select("term", "doc_name", "tfidf")


def query_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest corpus word for every logged query word that matches nothing."""
    terms = cut_lineage(document_frequency(spark, data_dir))
    return suggest_for_unmatched(R.distinct_queries(load_table(spark, data_dir, "search_queries")), terms)


def search_hit_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of every logged query, with the line in each that shows the match best."""
    ids, wanted = R.word_sets(load_table(spark, data_dir, "search_queries"))
    wanted = cut_lineage(wanted)
    hits = cut_lineage(best_matches(block_postings(index_of(spark, data_dir)), wanted, 10).select("key_id", "position", "doc_name"))
    lines = lines_of(spark, data_dir).withColumn("doc_name", F.lower("doc_name"))
    located = best_lines(hits, wanted, lines)
    return ids.join(located, "key_id").select("query_id", "position", "doc_name", "path", "byte_pos", "n_words")


def phrase_search_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that use each logged query of several words most often as an exact phrase."""
    lines = lines_of(spark, data_dir).withColumn("doc_name", F.lower("doc_name"))
    return phrase_search(load_table(spark, data_dir, "search_queries"), lines)


def export_term_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts as ``term#####document<TAB>count`` lines, unexportable names left out."""
    counts = R.term_counts(lines_of(spark, data_dir))
    return term_count_lines(counts).select("line")


def term_count_lines(counts: DataFrame) -> DataFrame:
    """Exportable counts with their text line: ``term, doc_name, count, line``."""
    ok = counts.filter(~F.col("doc_name").rlike(UNEXPORTABLE_NAME))
    return ok.withColumn(
        "line",
        F.concat(F.col("term"), F.lit("#####"), F.col("doc_name"), F.lit("\t"), F.col("count").cast("string")),
    )


def unexportable_term_counts(counts: DataFrame) -> DataFrame:
    """Counts whose document name the text layout cannot carry."""
    return counts.filter(F.col("doc_name").rlike(UNEXPORTABLE_NAME))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++ with 2^15 registers, about 0.6% standard error) and the exact occurrence count."""
    tokens = lines_of(spark, data_dir).select(F.explode(R.terms("line")).alias("term"))
    return tokens.agg(
        F.approx_count_distinct("term", rsd=0.008).alias("n_terms"),
        F.count(F.lit(1)).alias("n_occurrences"),
    )


def approx_top_df_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` terms held by the most lowercased documents.

    Document frequency is an aggregate with map-side combining, so the exact
    counts cost no more than a sketch's merge; the list is exact, ties by term.
    """
    freq = R.document_frequency(R.folded_term_counts(lines_of(spark, data_dir)))
    return top_k(freq, k, F.col("df").desc(), F.col("term").asc()).select("term", "df")


def approx_document_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of document length in terms (Greenwald-Khanna sketch)."""
    lengths = R.term_counts(lines_of(spark, data_dir)).groupBy("doc_name").agg(
        F.sum("count").alias("length")
    )
    lines = lines_of(spark, data_dir).select("doc_name").distinct()
    per_doc = lines.join(lengths, "doc_name", "left").select(
        F.coalesce("length", F.lit(0)).cast("bigint").alias("length")
    )
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], 10000)
    return per_doc.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def zero_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged queries the corpus cannot answer: null, empty, or no word in the vocabulary."""
    queries = load_table(spark, data_dir, "search_queries")
    one = queries.groupBy("query_id").agg(F.first("query", ignorenulls=False).alias("query"))
    with_words = one.withColumn("words", R.query_words("query"))
    vocabulary = (
        lines_of(spark, data_dir).select(F.explode(R.terms("line")).alias("word")).distinct()
    )
    asked = with_words.filter(F.col("query").isNotNull()).select(
        "query_id", F.explode("words").alias("word")
    )
    answered = asked.join(vocabulary, "word", "left_semi").select("query_id").distinct()
    reason = (
        F.when(F.col("query").isNull(), F.lit("null"))
        .when(F.size("words") == 0, F.lit("empty"))
        .otherwise(F.lit("no_match"))
    )
    unanswered = with_words.join(answered, "query_id", "left_anti")
    return unanswered.select("query_id", "query", reason.alias("reason"))


def similar_documents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each lowercased document's ``k`` most similar others by shared TF-IDF weight."""
    return S.similar_documents(index_of(spark, data_dir), k)
