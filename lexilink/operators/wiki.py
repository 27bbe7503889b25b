"""Wiki dump operators: titles, ids, bodies, links, words and the page index.

A dump is a table of lines, ``dump_file, byte_pos, line``, one page per line.
A *node row* is a line with a non-empty title; its links are the ``[[...]]``
targets of its bodies. All operators are row-local generators followed by
keyed aggregates, so hub pages that receive links from everywhere are summed
with map-side partial aggregation rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexilink.functions import wiki as W
from lexilink.operators.ranking import top_k_per_group, with_position
from lexilink.session import cut_lineage

LINE_KEY = ["dump_file", "byte_pos"]
#: Range of page ids that a segment of a posting list spans.
SEGMENT_IDS = 1 << 17


def with_titles(dump: DataFrame) -> DataFrame:
    """Add ``title``: the last title of the line, null when none or empty."""
    return dump.withColumn("title", W.title("line"))


def with_page_ids(dump: DataFrame) -> DataFrame:
    """Add ``page_id``: the id the page index reads, null when missing or not an integer."""
    return dump.withColumn("page_id", W.page_id("line"))


def body_rows(dump: DataFrame) -> DataFrame:
    """One row per text body: ``dump_file, byte_pos, pos, body``."""
    return dump.select(*LINE_KEY, F.posexplode(W.bodies("line")).alias("pos", "body")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def link_rows(dump: DataFrame) -> DataFrame:
    """One row per link occurrence: ``dump_file, byte_pos, title, pos, target``."""
    return dump.select(
        *LINE_KEY, W.title("line").alias("title"), F.posexplode(W.links("line")).alias("pos", "target")
    ).withColumn("pos", F.col("pos").cast("bigint"))


def alpha_word_rows(dump: DataFrame) -> DataFrame:
    """One row per ASCII letter word of the bodies: ``dump_file, byte_pos, pos, word``."""
    return dump.select(*LINE_KEY, F.posexplode(W.alpha_words("line")).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def node_rows(dump: DataFrame) -> DataFrame:
    """Lines with a title, with their links in order: ``dump_file, byte_pos, title, links``."""
    rows = dump.select(*LINE_KEY, W.title("line").alias("title"), W.links("line").alias("links"))
    return rows.filter(F.col("title").isNotNull())


def node_links(dump: DataFrame) -> DataFrame:
    """Link occurrences of node rows only: ``title, target``."""
    rows = node_rows(dump)
    return rows.select("title", F.explode("links").alias("target"))


def node_titles(dump: DataFrame) -> DataFrame:
    """Distinct titles of node rows."""
    return node_rows(dump).select("title").distinct()


def meant_pages(targets: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``page`` to link targets: the title that equals the target's name, or else the first one in any case.

    The name is what stands before an alias (``|``) or a section (``#``), without
    spaces around it. ``page`` is null where no title fits.
    """
    before = F.substring_index(F.substring_index("target", "|", 1), "#", 1)
    named = targets.withColumn("_name", F.btrim(before, F.lit(" "))).withColumn("_folded", F.lower("_name"))
    exact = titles.select(F.col("title").alias("_name"), F.col("title").alias("_exact"))
    folded = titles.groupBy(F.lower("title").alias("_folded")).agg(F.min("title").alias("_similar"))
    found = named.join(exact, "_name", "left").join(folded, "_folded", "left")
    return found.select(*targets.columns, F.coalesce("_exact", "_similar").alias("page"))


def pages_linked_together(dump: DataFrame, k: int = 5) -> DataFrame:
    """``title, position, other, n_both, share``: for each page the ``k`` others most often linked from the same pages.

    ``share`` is the number of pages that link to both over that of pages that
    link to either. Titles are numbered in their order, so pairs are counted as
    two numbers and ties still fall to the smaller title.
    """
    titles = cut_lineage(with_position(node_titles(dump), "title", name="page"))
    links = node_links(dump).distinct().join(titles.withColumnRenamed("title", "target"), "target")
    sources = titles.select("title", F.col("page").alias("source"))
    links = cut_lineage(links.join(sources, "title").select("source", "page"))
    degrees = links.groupBy("page").agg(F.count(F.lit(1)).alias("n"))
    links = cut_lineage(links.join(degrees, "page"))
    one, other = (links.select("source", F.col("page").alias(f"page_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = one.join(other, "source").filter("page_a < page_b").groupBy("page_a", "page_b", "n_a", "n_b")
    both = pairs.agg(F.count(F.lit(1)).alias("n_both"))
    share = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    sides = F.explode(F.array(F.struct(F.col("page_a").alias("page"), F.col("page_b").alias("other")),
                              F.struct(F.col("page_b").alias("page"), F.col("page_a").alias("other"))))
    shares = both.select(sides.alias("pair"), "n_both", share.alias("share")).select("pair.*", "n_both", "share")
    best = top_k_per_group(shares, ["page"], k, F.desc("share"), F.asc("other"))
    named = titles.select(F.col("page").alias("other"), F.col("title").alias("other_title"))
    found = best.join(titles, "page").join(named, "other")
    return found.select("title", "position", F.col("other_title").alias("other"), "n_both", "share")


def word_page_pairs(dump: DataFrame) -> DataFrame:
    """Distinct ``word, page_id`` pairs of lines that carry a page id."""
    rows = dump.select(W.page_id("line").alias("page_id"), W.alpha_words("line").alias("words"))
    with_id = rows.filter(F.col("page_id").isNotNull())
    return with_id.select(F.explode("words").alias("word"), "page_id").distinct()


def inverted_index(dump: DataFrame) -> DataFrame:
    """``word, page_ids``: the distinct page ids using each word, ascending.

    Pairs are made distinct first, so each word's list is built from one row per
    page, and repeats are dropped map-side before the shuffle.
    """
    pairs = word_page_pairs(dump)
    return pairs.groupBy("word").agg(F.sort_array(F.collect_list("page_id")).alias("page_ids"))


def posting_segments(dump: DataFrame, width: int = SEGMENT_IDS) -> DataFrame:
    """``word, segment, page_ids``: the page index with each word's list cut at multiples of ``width``.

    Segments in order, and the ascending ids in each, make up the whole list. A
    segment spans a bounded range of ids, so that of a word on every page is no larger than others.
    """
    rows = word_page_pairs(dump).withColumn("segment", F.floor(F.col("page_id") / width))
    return rows.groupBy("word", "segment").agg(F.sort_array(F.collect_list("page_id")).alias("page_ids"))


def joined_segments(segments: DataFrame) -> DataFrame:
    """``word, page_ids``: the whole lists again, for outputs that hold one in each row."""
    parts = segments.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("segment", "page_ids"))).alias("parts"))
    return parts.select("word", F.flatten("parts.page_ids").alias("page_ids"))


def adjacency(dump: DataFrame) -> DataFrame:
    """``title, n_rows, links, out_degree`` with the links of rows sharing a title pooled and sorted."""
    rows = node_rows(dump)
    merged = rows.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.flatten(F.collect_list("links"))).alias("links")
    )
    return merged.withColumn("out_degree", F.size("links").cast("bigint"))


def out_degrees(dump: DataFrame) -> DataFrame:
    """``title, n_rows, out_degree`` per distinct node title, without building link arrays."""
    rows = node_rows(dump)
    return rows.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.size("links")).cast("bigint").alias("out_degree")
    )


def audit(dump: DataFrame) -> DataFrame:
    """Classify every line by how the ranking and indexing jobs can use it."""
    title = W.title("line")
    pid = W.page_id("line")
    bodies = W.bodies("line")
    status = (
        F.when(F.col("line").rlike(r"^\s*$"), F.lit("blank"))
        .when(title.isNull(), F.lit("no_title"))
        .when(pid.isNull(), F.lit("no_id"))
        .otherwise(F.lit("ok"))
    )
    return dump.select(
        *LINE_KEY,
        title.isNotNull().alias("has_title"),
        F.size(bodies).cast("bigint").alias("n_bodies"),
        F.size(W.links("line")).cast("bigint").alias("n_links"),
        pid.alias("page_id"),
        status.alias("status"),
    )
