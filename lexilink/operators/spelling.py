"""Spelling suggestions: the closest known term within two edits of a word.

Two words within two edits of each other become equal when at most two
characters are deleted from each. That also holds for their beginnings, so both
sides are indexed by what is left of their first characters after such
deletions. A word has a bounded number of keys however long it is, words meet
only under equal keys, and the distance is computed for those pairs alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters at the start of a word from which keys are made, and most edits of a suggestion.
START, EDITS = 12, 2
WORD_TERM = r"^[\p{L}\p{Nd}_]+$"


def _shortened(word: Column) -> Column:
    """The word, and the word without each of its characters."""
    places = F.sequence(F.lit(1), F.length(word))
    without = F.transform(places, lambda i: F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.length(word))))
    return F.when(F.length(word) == 0, F.array(word)).otherwise(F.concat(F.array(word), without))


def deletion_keys(word: Column) -> Column:
    """Keys of which two words within two edits share one at least."""
    kept = F.array(F.substring(word, 1, START))
    for _ in range(EDITS):
        kept = F.array_distinct(F.flatten(F.transform(kept, _shortened)))
    # What follows the first characters may differ by the deleted ones.
    return F.array_distinct(F.transform(kept, lambda k: F.substring(k, 1, START - EDITS)))


def closest_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """``word, suggestion, distance`` for every distinct ``word`` that has a term within two edits.

    ``terms`` has term and df; only terms made of letters, decimal digits and
    '_' are suggested. The distance counts inserted, deleted and replaced
    characters. The closest term wins, then the one in more documents, then the
    first in binary order.
    """
    known = terms.filter(F.col("term").rlike(WORD_TERM)).select("term", "df", F.explode(deletion_keys(F.col("term"))).alias("key"))
    asked = words.select("word").distinct().select("word", F.explode(deletion_keys(F.col("word"))).alias("key"))
    alike = F.abs(F.length("word") - F.length("term")) <= EDITS
    pairs = asked.join(known, "key").filter(alike).select("word", "term", "df").distinct()
    near = pairs.withColumn("distance", F.levenshtein("word", "term", EDITS)).filter(F.col("distance").between(0, EDITS))
    best = near.groupBy("word").agg(F.min(F.struct("distance", (-F.col("df")).alias("less"), "term")).alias("best"))
    return best.select("word", F.col("best.term").alias("suggestion"), F.col("best.distance").alias("distance"))


def suggest_for_unmatched(asked: DataFrame, terms: DataFrame) -> DataFrame:
    """``word, n_queries, suggestion, distance`` for every query word that is no term.

    ``asked`` has query_id and its distinct ``words``. Words without a close
    term keep their row, with nulls.
    """
    used = asked.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_queries"))
    unmatched = used.join(terms.select(F.col("term").alias("word")), "word", "left_anti")
    return unmatched.join(closest_terms(unmatched, terms), "word", "left").select("word", "n_queries", "suggestion", "distance")
