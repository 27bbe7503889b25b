"""Wiki dumps as folders of text files, one page per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dump_folder(spark: SparkSession, path: str) -> DataFrame:
    """``dump_file, byte_pos, line`` of all text files below a folder, blank lines included.

    Lines end at LF, CR or CRLF. Readers don't tell where a line starts, so
    ``byte_pos`` is null.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    return text.select(F.col("_metadata.file_path").alias("dump_file"), F.lit(None).cast("long").alias("byte_pos"), F.col("value").alias("line"))
