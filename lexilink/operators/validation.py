"""Checks of a corpus listing before indexing: which paths the jobs cannot use, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexilink.functions.text import base_name, is_hidden

# Document names that the ``term#####document<TAB>value`` layout cannot carry.
UNEXPORTABLE_NAME = r"^#|#####|[\t\r\n]"


def problem_paths(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``path, reason`` for every listed or read path with a problem; the first reason that holds wins.

    Reasons, in order: ``hidden`` (base name starts with ``_`` or ``.``),
    ``unlisted`` (lines but no listing), ``unexportable`` (a name the text
    layout cannot carry), ``name_clash`` (another path has the same base name),
    ``case_clash`` (another base name is equal ignoring case), ``empty``
    (listed, no lines).
    """
    listed = files.select("path").distinct().withColumn("listed", F.lit(True))
    read = lines.select("path").distinct().withColumn("has_lines", F.lit(True))
    paths = listed.join(read, "path", "full_outer").withColumn("name", base_name("path"))
    per_name = paths.groupBy("name").agg(F.count(F.lit(1)).alias("paths_with_name"))
    per_folded = (
        paths.select("name").distinct().groupBy(F.lower("name").alias("folded"))
        .agg(F.count(F.lit(1)).alias("names_folded"))
    )
    joined = paths.join(per_name, "name").join(per_folded, F.lower(F.col("name")) == F.col("folded"))
    listed_col = F.coalesce("listed", F.lit(False))
    lines_col = F.coalesce("has_lines", F.lit(False))
    reason = (
        F.when(is_hidden("name"), "hidden")
        .when(lines_col & ~listed_col, "unlisted")
        .when(F.col("name").rlike(UNEXPORTABLE_NAME), "unexportable")
        .when(F.col("paths_with_name") > 1, "name_clash")
        .when(F.col("names_folded") > 1, "case_clash")
        .when(listed_col & ~lines_col, "empty")
    )
    return joined.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())
