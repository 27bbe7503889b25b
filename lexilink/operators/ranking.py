"""Ordering operators: global positions, top-k lists and per-group top-k.

A full ranking never goes through a single task: rows are range-sorted across
partitions, each row is tagged with its partition and place, and a table of
per-partition counts (one row per partition, so its size is bounded by the
partition count) turns the tags into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexilink.session import cut_lineage

_ROW_BITS = 33


def with_position(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add a 1-based position in the given total order, computed without a single-task sort."""
    tagged = df.orderBy(*order).withColumn("_row_tag", F.monotonically_increasing_id())
    # Fix the tags in reliable storage so that both uses below see the same ones.
    tagged = cut_lineage(tagged)
    part = F.shiftright(F.col("_row_tag"), _ROW_BITS)
    place = F.col("_row_tag").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("_part", "_offset")), part == F.col("_part"))
    return joined.withColumn(name, (F.col("_offset") + place + 1).cast("bigint")).drop(
        "_row_tag", "_part", "_offset"
    )


def top_k(df: DataFrame, k: int, *order: Column | str, name: str = "position") -> DataFrame:
    """The first ``k`` rows in the given order, numbered from 1.

    The limit runs as a per-partition top-k before one small merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(
    df: DataFrame, keys: list[str], k: int, *order: Column | str, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1.

    Filtering ``row_number() <= k`` lets Spark cut each group to ``k`` rows in
    every partition before the shuffle, so a large group never travels whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).filter(F.col(name) <= k)
