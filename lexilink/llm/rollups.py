"""Token totals by source, language and tokenizer version, kept up to date from signed changes.

A change inserts a document's count, deletes it or revises it. Each becomes
signed numbers that add up, so a batch only ever adds rows to the store and no
earlier batch is read to apply it. A batch is one folder named by its id; it
counts once its write is complete, and committing it again replaces it by the
same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.sources.versions import committed, version_path

KEYS = ["source", "lang", "tokenizer"]
CHANGES = ("insert", "delete", "revise")


def signed(changes: DataFrame) -> DataFrame:
    """Signed document and token numbers of changes, summed by key.

    ``changes`` has ``op``, the keys, ``n_tokens`` (the count inserted, deleted
    or now valid) and ``old_tokens`` (the count that a revision replaces; not
    read otherwise). Null keys are a group of their own, null counts are 0, and
    repeated rows are separate changes. An unknown ``op`` fails the job.
    """
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("op", F.lit("null"))))
    docs = F.when(F.col("op") == "insert", 1).when(F.col("op") == "delete", -1).when(F.col("op") == "revise", 0)
    tokens = F.when(F.col("op") == "insert", new).when(F.col("op") == "delete", -new)
    return changes.groupBy(*KEYS).agg(
        F.sum(docs.otherwise(unknown.cast("int"))).alias("n_docs"),
        F.sum(tokens.otherwise(new - old)).alias("n_tokens"),
    )


def commit(changes: DataFrame, root: str, batch_id: int) -> None:
    """Add a batch of changes to the store under ``root``, unless it is there already."""
    spark = changes.sparkSession
    name = f"batch-{batch_id}"
    if name not in committed(spark, root):
        signed(changes).write.mode("overwrite").parquet(version_path(root, name))


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens of every key over all complete batches; keys without documents are left out."""
    paths = [version_path(root, name) for name in committed(spark, root)]
    if not paths:
        return spark.createDataFrame([], "source string, lang string, tokenizer string, n_docs long, n_tokens long")
    summed = spark.read.parquet(*paths).groupBy(*KEYS)
    return summed.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).filter("n_docs != 0")
