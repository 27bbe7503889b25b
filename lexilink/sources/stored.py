"""Stored text layouts: index, hits, postings and link-rank state.

Layouts, one record per line:

* term scores - ``term#####document<TAB>value``;
* document scores - ``document<TAB>score``;
* postings - ``word<TAB>id,id,...`` with ids ascending;
* link-rank state - a key/value file of text pairs: key = title, value = each
  link followed by four U+20A9 signs, then the rank.

Doubles print as the shortest decimal that reads back to the same value, in
the Java style (``1.0E-4``). Parsers keep ``src_file, byte_pos`` of every line
and send lines they cannot read to a quarantine table instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.functions.formatting import java_double
from lexilink.operators.validation import UNEXPORTABLE_NAME

TERM_DELIMITER = "#####"
# Separator after every link of a stored link-rank state (U+20A9 four times).
LINK_SEPARATOR = "₩₩₩₩"

# term#####document<TAB>value, split at the last tab and the last delimiter before it.
_TERM_ROW = r"(?s)^(.*)#####(.*)\t([^\t]*)$"
# A decimal number, as opposed to the hexadecimal and suffixed ones that a cast accepts too.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _finite_double(text: Column) -> Column:
    value = text.try_cast("double")
    finite = text.rlike(_DECIMAL) & value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value)


def _parse_term_rows(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    matched = line.rlike(_TERM_ROW)
    value = _finite_double(F.regexp_extract(line, _TERM_ROW, 3))
    return lines.select(
        "src_file",
        "byte_pos",
        "line",
        F.when(matched, F.regexp_extract(line, _TERM_ROW, 1)).alias("term"),
        F.when(matched, F.regexp_extract(line, _TERM_ROW, 2)).alias("doc_name"),
        F.when(matched, value).alias("value"),
    )


def parse_term_scores(lines: DataFrame) -> DataFrame:
    """Well-formed stored index lines: ``src_file, byte_pos, term, doc_name, value``."""
    parsed = _parse_term_rows(lines)
    return parsed.filter(F.col("value").isNotNull()).select("src_file", "byte_pos", "term", "doc_name", "value")


def malformed_term_scores(lines: DataFrame) -> DataFrame:
    """Stored index lines that lack a delimiter or a finite value: ``src_file, byte_pos, line``."""
    parsed = _parse_term_rows(lines)
    return parsed.filter(F.col("value").isNull()).select("src_file", "byte_pos", "line")


def _parse_doc_rows(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    parts = F.split(line, "\t", -1)
    ok_shape = F.size(parts) == 2
    doc = F.when(ok_shape, parts[0])
    score = F.when(ok_shape & (doc != ""), _finite_double(parts[1]))
    return lines.select("src_file", "byte_pos", "line", doc.alias("doc_name"), score.alias("score"))


def parse_doc_scores(lines: DataFrame) -> DataFrame:
    """Well-formed stored hit lines: ``src_file, byte_pos, doc_name, score``."""
    parsed = _parse_doc_rows(lines)
    return parsed.filter(F.col("score").isNotNull()).select("src_file", "byte_pos", "doc_name", "score")


def malformed_doc_scores(lines: DataFrame) -> DataFrame:
    """Hit lines without exactly one tab, with an empty document or a non-finite score."""
    parsed = _parse_doc_rows(lines)
    return parsed.filter(F.col("score").isNull()).select("src_file", "byte_pos", "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of stored text files as ``src_file, byte_pos, line``.

    ``byte_pos`` is the line's place within its file split (the text reader keeps
    no byte offsets); parsers only carry it along as a key.
    """
    text = spark.read.text(path)
    return text.select(
        F.col("_metadata.file_path").alias("src_file"),
        F.monotonically_increasing_id().alias("byte_pos"),
        F.col("value").alias("line"),
    )


def term_score_lines(df: DataFrame, value_col: str, doc_col: str = "doc_name") -> DataFrame:
    """``line = term#####document<TAB>value`` for rows the layout can carry."""
    value = F.col(value_col)
    printed = (
        value.cast("string") if dict(df.dtypes)[value_col] in ("bigint", "int") else java_double(value)
    )
    return df.withColumn(
        "line", F.concat(F.col("term"), F.lit(TERM_DELIMITER), F.col(doc_col), F.lit("\t"), printed)
    )


def write_term_scores(df: DataFrame, path: str, value_col: str, mode: str = "error") -> None:
    """Write term scores as ``term#####document<TAB>value`` text files.

    The default mode refuses to run when the output folder exists. A document
    name that could not be read back from the layout stops the write.
    """
    refused = F.raise_error(F.concat(F.lit("the layout cannot carry the name "), F.col("doc_name")))
    name = F.when(F.col("doc_name").rlike(UNEXPORTABLE_NAME), refused).otherwise(F.col("doc_name"))
    term_score_lines(df.withColumn("doc_name", name), value_col).select("line").write.mode(mode).text(path)


def doc_score_lines(df: DataFrame, name_col: str = "doc_name", value_col: str = "score") -> DataFrame:
    """``line = document<TAB>score`` with the score printed Java-style."""
    return df.withColumn("line", F.concat(F.col(name_col), F.lit("\t"), java_double(value_col)))


def write_doc_scores(
    ranked: DataFrame,
    path: str,
    name_col: str = "doc_name",
    value_col: str = "score",
    mode: str = "overwrite",
    single_file: bool = False,
) -> None:
    """Write ranked rows as ``name<TAB>score`` text in position order.

    The rows are range-sorted by position across part files, so reading the
    parts in name order gives the lines in position order and no task holds
    the whole list. ``single_file`` concatenates the sorted parts into one file
    (``coalesce`` keeps their order); then one task writes every line, so it
    suits lists bounded by the number of documents.
    """
    lines = doc_score_lines(ranked, name_col, value_col).orderBy("position").select("line")
    (lines.coalesce(1) if single_file else lines).write.mode(mode).text(path)


def write_postings(postings_lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``word<TAB>ids`` lines sorted by word within each file."""
    postings_lines.sortWithinPartitions("word").select("line").write.mode(mode).text(path)


def state_pairs(state: DataFrame) -> DataFrame:
    """``key, value`` text pairs of a link-rank state."""
    links = F.array_join(F.transform("links", lambda x: F.concat(x, F.lit(LINK_SEPARATOR))), "")
    return state.select(F.col("title").alias("key"), F.concat(links, java_double("rank")).alias("value"))


def state_from_pairs(pairs: DataFrame) -> DataFrame:
    """``title, links, rank`` from ``key, value`` pairs: the last piece is the rank."""
    pieces = F.split(F.col("value"), LINK_SEPARATOR, -1)
    n = F.size(pieces)
    return pairs.select(
        F.col("key").alias("title"),
        F.slice(pieces, 1, n - 1).alias("links"),
        F.element_at(pieces, -1).cast("double").alias("rank"),
    )


def write_state(state: DataFrame, path: str) -> None:
    """Write a link-rank state as a Hadoop SequenceFile of ``Text`` pairs.

    The SequenceFile writer exists only on the RDD API, so the pairs cross into
    Python workers here; the rest of the job stays in DataFrames.
    """
    state_pairs(state).rdd.map(lambda r: (r["key"], r["value"])).saveAsSequenceFile(path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Read a link-rank state written by ``write_state``."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return state_from_pairs(spark.createDataFrame(rdd, "key string, value string"))
