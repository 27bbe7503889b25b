"""Jobs over a wiki dump: extraction, link reports, the page index and page search.

Each job takes a session and the folder holding the ``wiki_lines`` table
(``dump_file, byte_pos, line``) and returns one lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.functions import wiki as W
from lexilink.operators import retrieval as R
from lexilink.operators import wiki as K
from lexilink.operators.ranking import top_k, with_position
from lexilink.operators.components import connected_components
from lexilink.session import load_table

DEFAULT_QUERY = "the eran shen"
DEFAULT_WORDS = "eran shen"


def dump_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "wiki_lines").select("dump_file", "byte_pos", "line")


def wiki_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title of every dump line (null when none or empty)."""
    return K.with_titles(dump_of(spark, data_dir)).select("dump_file", "byte_pos", "title")


def wiki_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric page id of every dump line, as the page index reads it."""
    return K.with_page_ids(dump_of(spark, data_dir)).select("dump_file", "byte_pos", "page_id")


def wiki_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text body of every line."""
    return K.body_rows(dump_of(spark, data_dir))


def wiki_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link occurrence inside the bodies, with its source title."""
    return K.link_rows(dump_of(spark, data_dir))


def wiki_alpha_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ASCII letter word of the bodies, case kept."""
    return K.alpha_word_rows(dump_of(spark, data_dir))


def wiki_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word and the ascending distinct ids of the pages using it."""
    return K.inverted_index(dump_of(spark, data_dir))


def export_postings_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page index as ``word<TAB>id,id,...`` lines."""
    return postings_lines(K.inverted_index(dump_of(spark, data_dir))).select("line")


def postings_lines(index: DataFrame) -> DataFrame:
    """Add ``line = word<TAB>comma-joined ids`` to ``word, page_ids`` rows."""
    ids = F.array_join(F.transform("page_ids", lambda i: i.cast("string")), ",")
    return index.withColumn("line", F.concat(F.col("word"), F.lit("\t"), ids))


def wiki_posting_stats(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` words with the most pages, ties by word."""
    pairs = K.word_page_pairs(dump_of(spark, data_dir))
    sizes = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_pages"))
    return top_k(sizes, k, F.col("n_pages").desc(), F.col("word").asc()).select("position", "word", "n_pages")


def wiki_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node title with the pooled, sorted links of its rows."""
    return K.adjacency(dump_of(spark, data_dir)).select("title", "n_rows", "links", "out_degree")


def wiki_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, node rows and distinct titles of the dump."""
    titled = dump_of(spark, data_dir).select(W.title("line").alias("title"))
    return titled.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("title").alias("n_node_rows"),
        F.count_distinct("title").alias("n_titles"),
    )


def wiki_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ranking and indexing jobs can use every line."""
    return K.audit(dump_of(spark, data_dir))


def top_linked_pages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most-linked targets, with their distinct sources and whether they are pages."""
    dump = dump_of(spark, data_dir)
    links = K.node_links(dump)
    counts = links.groupBy("target").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("title").alias("n_sources")
    )
    best = top_k(counts, k, F.col("occurrences").desc(), F.col("target").asc())
    pages = K.node_titles(dump).select(F.col("title").alias("target"), F.lit(True).alias("_page"))
    joined = best.join(pages, "target", "left")
    return joined.select(
        "position", "target", "occurrences", "n_sources", F.coalesce("_page", F.lit(False)).alias("is_page")
    )


def broken_links_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets that no node row carries as its title."""
    dump = dump_of(spark, data_dir)
    links = K.link_rows(dump).select("title", "target")
    broken = links.join(K.node_titles(dump).withColumnRenamed("title", "target"), "target", "left_anti")
    return broken.groupBy("target").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("title").alias("n_sources")
    )


def broken_link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken link target with the page it means, if there is one."""
    broken = broken_links_report(spark, data_dir).select("target", "occurrences")
    return K.meant_pages(broken, K.node_titles(dump_of(spark, data_dir)))


def link_degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree, in-degree and distinct other in-linking titles of every node title."""
    dump = dump_of(spark, data_dir)
    out = K.out_degrees(dump)
    links = K.node_links(dump)
    incoming = links.groupBy(F.col("target").alias("title")).agg(
        F.count(F.lit(1)).alias("in_degree"),
        F.count_distinct(F.when(F.col("title") != F.col("target"), F.col("title"))).alias("in_titles"),
    )
    joined = out.join(incoming, "title", "left")
    return joined.select(
        "title",
        "out_degree",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("in_titles", F.lit(0)).cast("bigint").alias("in_titles"),
    )


def pages_without_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node titles that no node row with another title links to."""
    dump = dump_of(spark, data_dir)
    linked = (
        K.node_links(dump)
        .filter(F.col("title") != F.col("target"))
        .select(F.col("target").alias("title"))
        .distinct()
    )
    return K.out_degrees(dump).join(linked, "title", "left_anti").select("title", "n_rows", "out_degree")


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles carried by two or more lines, with their distinct page ids."""
    rows = dump_of(spark, data_dir).select(W.title("line").alias("title"), W.page_id("line").alias("page_id"))
    titled = rows.filter(F.col("title").isNotNull())
    grouped = titled.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_set("page_id")).alias("page_ids")
    )
    return grouped.filter(F.col("n_rows") >= 2)


def search_wiki_bodies(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """TF-IDF keyword search over page bodies, one document per distinct node title."""
    dump = dump_of(spark, data_dir)
    rows = dump.select(W.title("line").alias("title"), W.bodies("line").alias("bodies"))
    titled = rows.filter(F.col("title").isNotNull())
    n_docs = titled.agg(F.count_distinct("title").alias("n_docs"))
    bodies = titled.select(F.col("title").alias("doc_name"), F.explode("bodies").alias("line"))
    counts = R.term_weights(R.term_counts(bodies).withColumnRenamed("count", "tf"))
    idf = R.inverse_document_frequency(R.document_frequency(counts), n_docs)
    index = counts.join(idf, "term").withColumn("tfidf", F.col("wf") * F.col("idf"))
    hits = R.search(index, query)
    ranked = with_position(hits, R.tie_key("score").desc(), F.col("doc_name").asc())
    return ranked.select("position", F.col("doc_name").alias("title"), "score")


def word_matches(dump: DataFrame, words: list[str]) -> DataFrame:
    """``page_id, title`` of lines with a page id whose bodies use one of ``words`` (case kept)."""
    rows = dump.select(
        W.page_id("line").alias("page_id"), W.title("line").alias("title"), W.alpha_words("line").alias("w")
    )
    with_id = rows.filter(F.col("page_id").isNotNull())
    hit = F.arrays_overlap("w", F.array(*[F.lit(x) for x in words])) if words else F.lit(False)
    return with_id.filter(hit).groupBy("page_id").agg(F.min("title").alias("title"))



def wiki_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page title with the smallest title that links connect it to, in any direction, and the size of that island."""
    dump = dump_of(spark, data_dir)
    titles = K.node_rows(dump).select("title").distinct()
    links = K.node_rows(dump).select(F.col("title").alias("a"), F.explode("links").alias("b")).distinct()
    joined = links.join(titles.withColumnRenamed("title", "b"), "b", "left_semi")
    islands = connected_components(joined.select("a", "b")).withColumnRenamed("vertex", "title")
    named = titles.join(islands, "title", "left").select("title", F.coalesce("component", "title").alias("island"))
    sizes = named.groupBy("island").agg(F.count(F.lit(1)).alias("n_titles"))
    return named.join(sizes, "island").select("title", "island", "n_titles")


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For 'see also' lists: the five pages most often linked from the same pages as each page."""
    return K.pages_linked_together(dump_of(spark, data_dir))
