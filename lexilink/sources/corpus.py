"""Corpus sources: text lines of document files, their listing and change feed.

A corpus is a folder tree of text files; a document is named by a file's base
name. Lines arrive either as a table of ``(path, byte_pos, line)`` rows or by
scanning the folder tree itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.functions.text import base_name, is_hidden
from lexilink.session import TASK_BYTES, cut_lineage, spread_text


def corpus_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines of the visible documents: ``path, byte_pos, line, doc_name``.

    A line read twice (the same ``path`` and ``byte_pos``) counts once, and files
    whose base name starts with ``_`` or ``.`` are skipped, as a file scan does.
    """
    return distinct_lines(lines).filter(~is_hidden(base_name("path"))).withColumn("doc_name", base_name("path"))


def distinct_lines(lines: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``path, byte_pos, line`` of every line once, in tasks whose size doesn't grow with the corpus."""
    # Copies are identical rows, so a hash aggregate over all three columns drops
    # them (a keyed ``first`` would need a sort instead). It uses the same shuffle.
    return spread_text(lines.select("path", "byte_pos", "line"), "line", "path", "byte_pos", task_bytes=task_bytes).distinct()


def corpus_paths(files: DataFrame) -> DataFrame:
    """Distinct listed paths, with their base names and sizes.

    A path listed twice counts once; hidden and empty files are kept.
    """
    return (
        files.groupBy("path")
        .agg(F.max("size_bytes").alias("size_bytes"))
        .withColumn("doc_name", base_name("path"))
    )


def corpus_size(files: DataFrame) -> DataFrame:
    """One row with ``n_docs``: the number of distinct listed paths, as the weighting counts it."""
    return files.agg(F.count_distinct("path").alias("n_docs"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, size_bytes`` of every file below a folder, hidden and empty ones included.

    Tasks list the folders of one depth at a time, and names stay in tables.
    """
    root = _strip_scheme_text(path)
    found, folders = [], spark.createDataFrame([(root,)], "path string")
    while not folders.isEmpty():
        listed = cut_lineage(folders.mapInArrow(_listing(root), "path string, size_bytes long, is_folder boolean"))
        found.append(listed.filter("not is_folder").select("path", "size_bytes"))
        folders = listed.filter("is_folder").select("path").repartition(spark.sparkContext.defaultParallelism)
    return reduce(DataFrame.unionByName, found)


def _listing(root: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, start = FileSystem.from_uri(root)
        prefix = root.removesuffix(start)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                held = files.get_file_info(FileSelector(folder.removeprefix(prefix)))
                rows = [(prefix + f.path, f.size or 0, f.type == FileType.Directory) for f in held]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["path", "size_bytes", "is_folder"])

    return work


def list_corpus_directory(spark: SparkSession, path: str, lower_names: bool = False) -> DataFrame:
    """Every visible file of a folder tree, empty ones included: ``path, doc_name``.

    Only files whose own name starts with ``_`` or ``.`` are left out, whatever their folders are called.
    """
    files = list_files(spark, path).select("path").filter(~is_hidden(base_name("path")))
    return files.withColumn("doc_name", F.lower(base_name("path")) if lower_names else base_name("path"))


def read_corpus_directory(spark: SparkSession, path: str, lower_names: bool = False) -> DataFrame:
    """Scan a folder tree of text files into ``path, doc_name, line`` rows.

    Lines split at CRLF, CR or LF. Files whose names start with ``_`` or ``.``
    are skipped. Names arrive URL-encoded from the file index, so they are decoded back
    to the names as written; ``lower_names`` folds the document names to lower case.
    """
    return _read_lines(spark, path, list_corpus_directory(spark, path), lower_names)


def _read_lines(spark: SparkSession, path: str, listing: DataFrame, lower_names: bool) -> DataFrame:
    # A scan passes over hidden folders unless they are named: only those few names reach the driver.
    hidden = F.regexp_extract(F.substring("path", len(_strip_scheme_text(path).rstrip("/")) + 1, 1 << 30), r"^(/.*)?/[_.][^/]*(?=/)", 0)
    folders = listing.select(hidden.alias("below")).filter("below != ''").distinct().collect()
    root = path.rstrip("/")
    named = [root + re.sub(r"([\\{}\[\]*?])", r"\\\1", r.below) for r in folders]
    rows = None
    for folder in [root, *named]:
        text = spark.read.option("recursiveFileLookup", "true").text(folder)
        decoded = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
        text = text.select(_strip_scheme(decoded).alias("path"), F.col("value").alias("line"))
        rows = text if rows is None else rows.unionByName(text)
    rows = rows.filter(~is_hidden(base_name("path")))
    return rows.withColumn("doc_name", F.lower(base_name("path")) if lower_names else base_name("path"))


def _strip_scheme(c):
    return F.regexp_replace(c, r"^file:(//)?", "")


def _strip_scheme_text(p: str) -> str:
    if p.startswith("file://"):
        return p[len("file://"):]
    if p.startswith("file:"):
        return p[len("file:"):]
    return p


def directory_summary(spark: SparkSession, path: str, lower_names: bool = False) -> DataFrame:
    """``doc_name, n_files, n_lines`` of a folder tree of text files, zero-byte files included."""
    listing = list_corpus_directory(spark, path, lower_names)
    files = listing.groupBy("doc_name").agg(F.count(F.lit(1)).alias("n_files"))
    lines = _read_lines(spark, path, listing, lower_names).groupBy("doc_name").agg(F.count(F.lit(1)).alias("n_lines"))
    joined = files.join(lines, "doc_name", "full_outer")
    return joined.select(
        "doc_name",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    )
