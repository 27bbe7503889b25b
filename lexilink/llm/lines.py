"""Removal of boilerplate lines found with a fixed-depth tree of line templates.

A line first goes to a leaf of the tree by its number of tokens and its leading
tokens; tokens that hold a digit are variable fields from the start. In each
leaf a word is constant if it recurs at its place, and all others are variable
fields too. A line is boilerplate if enough of its words are constant and its
template recurs in many surroundings. These are the nearest lines before and
after it that are neither blank nor in a leaf that recurs, so a notice of
several lines goes whole. Lines of copied documents recur in the same
surroundings, so a document is not emptied because copies of it exist. In a
text with hardly a line of its own, which mostly is a changed copy, the adjacent
lines are the surroundings. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexilink.session import cut_lineage, load_table

#: Leading tokens that lead to a leaf, fewest constant words of a template with so many words, their least share of all words.
DEPTH, LEAST_WORDS, CONSTANT_SHARE = 3, 3, 0.7
#: Surroundings in which a template must recur, and the least number of them for each distinct text.
SURROUNDINGS, SURROUNDINGS_PER_TEXT = 8, 0.5
#: Surroundings for templates of fewer words, since short lines of prose recur by chance.
SHORT_SURROUNDINGS = 32
#: Share of a text's characters in lines of its own from which on these lines are the surroundings.
OWN_SHARE = 0.2
FIELD = "<*>"
SPACES = " \t\v\f\r"


def _plain(words: Column) -> Column:
    """Words with a field in place of every token that holds a digit."""
    return F.regexp_replace(words, r"(?<!\S)[^\s\d]*+\d\S*", FIELD)


def _words(tokens: Column) -> Column:
    """Number of tokens with a letter."""
    return F.size(F.filter(tokens, lambda t: t.rlike(r"\p{L}")))


def _lines(texts: DataFrame) -> DataFrame:
    """Lines that aren't blank, with their place and leaf; the kind and amount of white space don't matter."""
    lines = texts.select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    tokens = F.split(F.btrim("line", F.lit(SPACES)), r"\s+")
    leading = _plain(F.array_join(F.slice(tokens, 1, DEPTH), " "))
    return lines.filter(F.col("line").rlike(r"\S")).withColumn("leaf", F.xxhash64(F.size(tokens), leading))


def _busy(lines: DataFrame) -> DataFrame:
    """The lines of leaves that recur, with their surroundings."""
    places = lines.select("leaf", "copy", "place").distinct()
    leaves = places.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= SURROUNDINGS)
    # Stored, so that its size is known and the texts need no shuffle while it is small.
    leaves = cut_lineage(leaves.select("leaf", F.lit(True).alias("busy")))
    own = F.col("busy").isNull()
    marked = lines.join(leaves, "leaf", "left").select(
        "doc_id", "copy", "place", "leaf", F.when(~own, F.col("line")).alias("line"), F.length("line").alias("size"),
        F.when(own, F.length("line")).otherwise(0).alias("own_size"),
        F.xxhash64("line").alias("any"), F.when(own, F.xxhash64("line")).alias("own"),
    )
    text = Window.partitionBy("doc_id", "copy")
    sides = [text.orderBy(order).rangeBetween(Window.unboundedPreceding, -1) for order in (F.asc("place"), F.desc("place"))]
    nearest, adjacent = (F.xxhash64(*(F.last(name, True).over(side) for side in sides)) for name in ("own", "any"))
    varied = F.sum("own_size").over(text) >= OWN_SHARE * F.sum("size").over(text)
    marked = marked.withColumn("around", F.when(varied, nearest).otherwise(adjacent))
    return marked.filter("line is not null").select("doc_id", "copy", "place", "leaf", "line", "around")


def _templates(busy: DataFrame) -> DataFrame:
    """The template of each distinct line that has enough constant words."""
    kinds = busy.select("leaf", "line", "copy", "place").distinct().groupBy("leaf", "line").agg(F.count(F.lit(1)).alias("n"))
    kinds = cut_lineage(kinds.withColumn("tokens", F.split("line", " ")))
    tokens = kinds.select("leaf", "line", "n", F.posexplode("tokens").alias("at", "token"))
    spot = ["leaf", "at", "token"]
    constant = tokens.filter(F.col("token").rlike(r"\p{L}")).groupBy(*spot).agg(F.sum("n").alias("n"))
    constant = cut_lineage(constant.filter(F.col("n") >= SURROUNDINGS).select(*spot))
    known = tokens.join(constant, spot).groupBy("line").agg(F.collect_list("at").alias("known"))
    shown = F.transform("tokens", lambda t, i: F.when(F.array_contains("known", i), t).otherwise(FIELD))
    words = _words(F.col("tokens"))
    enough = F.size("known") >= F.greatest(F.least(F.lit(LEAST_WORDS), words), CONSTANT_SHARE * words)
    return kinds.join(known, "line").filter(enough).select("line", F.array_join(shown, " ").alias("template"))


def template_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The boilerplate lines of a corpus: doc_id, ``copy`` (a hash of the text), ``place`` (from 0) and ``template``."""
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    line = _plain(F.regexp_replace(F.btrim("line", F.lit(SPACES)), r"\s+", " "))
    busy = cut_lineage(_busy(_lines(texts)).withColumn("line", line))
    named = busy.join(cut_lineage(_templates(busy)), "line")
    named = cut_lineage(named.select("doc_id", "copy", "place", "around", "template"))
    # Hot templates are reduced before each shuffle.
    once = named.select("template", "around", "copy").distinct()
    places = once.groupBy("template", "around").agg(F.count(F.lit(1)).alias("n"))
    totals = places.groupBy("template").agg(F.count(F.lit(1)).alias("surroundings"), F.sum("n").alias("texts"))
    short = _words(F.split("template", " ")) < LEAST_WORDS
    least = F.greatest(F.when(short, SHORT_SURROUNDINGS).otherwise(SURROUNDINGS), SURROUNDINGS_PER_TEXT * F.col("texts"))
    recurring = cut_lineage(totals.filter(F.col("surroundings") >= least).select("template"))
    return named.join(recurring, "template").select("doc_id", "copy", "place", "template")


def drop_template_lines(documents: DataFrame, keep: tuple[str, ...] = (), id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Documents without their boilerplate lines.

    Returns doc_id, text, n_lines and n_dropped for every document; a text made
    of such lines only becomes empty, a null text stays null and has no lines.
    Repeated rows and rows without an id stay. Columns named in ``keep`` come
    along, others are not read.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *keep)
    dropped = template_lines(texts).groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"))
    dropped = cut_lineage(dropped.agg(F.collect_set("place").alias("dropped")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_copy"))
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped", i)), "\n")
    return texts.join(dropped, same, "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        *keep,
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its boilerplate lines, with line counts."""
    return drop_template_lines(load_table(spark, data_dir, "documents"))
