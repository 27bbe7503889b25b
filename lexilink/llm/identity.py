"""Keys that tell documents apart where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexilink.session import cut_lineage


def with_key(docs: DataFrame) -> DataFrame:
    """Every document once, with a unique ``_key``: its id, or for other texts of an id and without one a larger number.

    A repeated row is one document; so is each text without an id, and each text
    of an id that has several. Reads doc_id and text and keeps all other columns.
    """
    odd = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 or doc_id is null").select("doc_id")
    if odd.isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    odd = cut_lineage(odd).withColumnRenamed("doc_id", "_odd")
    same = F.col("doc_id").eqNullSafe(F.col("_odd"))
    digest = F.xxhash64("doc_id", "text")
    # Without an id each text is a group of its own, so that no group grows with their number.
    of_id = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), digest)).orderBy(digest)
    first = F.col("doc_id").isNotNull() & (F.row_number().over(of_id) == 1)
    other = digest.bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    once = docs.join(odd, same, "left_semi").dropDuplicates(["doc_id", "text"])
    once = once.withColumn("_key", F.when(first, F.col("doc_id")).otherwise(other))
    return docs.join(odd, same, "left_anti").withColumn("_key", F.col("doc_id")).unionByName(once)
