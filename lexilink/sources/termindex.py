"""A term index stored in order, so that single terms are read without the rest.

Rows are sorted by term across and within Parquet files, and a file holds one
row group of bounded size. Parquet keeps the smallest and largest term of each
row group, and a lookup's filter lets the scan skip all groups without a wanted term.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a file; small enough for one row group.
GROUP_ROWS = 1_000_000


def write_term_index(index: DataFrame, path: str, group_rows: int = GROUP_ROWS) -> None:
    """Store ``index`` (term, doc_name and other columns) sorted by term, replacing an older one.

    Very common terms are split over several files.
    """
    ordered = index.repartitionByRange("term", "doc_name").sortWithinPartitions("term", "doc_name")
    ordered.write.mode("overwrite").option("maxRecordsPerFile", group_rows).parquet(path)


def _any_of(tests: list[Column]) -> Column:
    """True if any test is; a balanced tree, so that long lists stay shallow."""
    half = len(tests) // 2
    return _any_of(tests[:half]) | _any_of(tests[half:]) if half else tests[0]


def lookup_terms(spark: SparkSession, path: str, terms: Iterable[str]) -> DataFrame:
    """The rows of a stored index whose term equals one of ``terms``, compared in lower case.

    Terms are matched whole; repeated and empty ones don't matter.
    """
    index = spark.read.parquet(path)
    wanted = sorted({t.lower() for t in terms if t})
    # Single comparisons all reach the scan, while a long list would only give it a range.
    return index.filter(_any_of([F.col("term") == t for t in wanted])) if wanted else index.limit(0)


def groups_without(spark: SparkSession, path: str, terms: Iterable[str]) -> tuple[int, int]:
    """Row groups of a stored index that cannot hold any of ``terms``, and their rows."""
    groups = spark.read.parquet(path).groupBy("_metadata.file_path").agg(
        F.min("term").alias("low"), F.max("term").alias("high"), F.count(F.lit(1)).alias("n"))
    wanted = [F.lit(t.lower()).between(F.col("low"), F.col("high")) for t in terms if t]
    others = groups.filter(~_any_of(wanted)) if wanted else groups
    return others.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()


def rows_scanned(df: DataFrame) -> int:
    """Run a filter over one scan and return how many rows the scan read, before the filter."""
    execution = df.select("*")._jdf.queryExecution()  # a new one, as metrics add up over runs
    execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    scanned = [leaves.apply(i).metrics().get("numOutputRows") for i in range(leaves.size())]
    return sum(m.get().value() for m in scanned if m.isDefined())


def check_skipped(spark: SparkSession, path: str, terms: Iterable[str]) -> int:
    """Raise unless a lookup skips all row groups without a wanted term; returns their number."""
    terms = list(terms)
    groups, rows = groups_without(spark, path, terms)
    read = rows_scanned(lookup_terms(spark, path, terms))
    if read > spark.read.parquet(path).count() - rows:
        raise RuntimeError(f"a lookup in {path} read {read} rows, some of them in groups without the terms")
    return groups
