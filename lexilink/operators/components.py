"""Connected components of an undirected graph by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lexilink.session import cut_lineage, drop_scratch, scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (a, b) with the smallest vertex it is connected to.

    Returns ``vertex`` and ``component``, one row per vertex that has an edge;
    self-loops and edges with a null end are ignored, repeats are harmless. In
    each round a vertex hands its larger neighbours to its smallest one, and
    then does the same with its smaller neighbours, until every component is a
    star around its smallest vertex. Only pairs of ids move, a vertex with very
    many neighbours is reduced to a minimum before the shuffle, and each round
    is stored in the shared checkpoint folder.
    """
    spark, path = edges.sparkSession, scratch_path(edges.sparkSession, "links")
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = cut_lineage(links.filter("a != b and a is not null and b is not null").distinct(), path)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a")
        hung = larger.select(F.col("v").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        smaller = hung.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
        )).alias("e")).select("e.a", "e.b").filter("a != b").distinct()
        seen, used, path = Observation(), path, scratch_path(spark, "links")
        links = cut_lineage(smaller.observe(
            seen, F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)).alias("digest")
        ), path)
        drop_scratch(spark, used)
        after = (seen.get["n"], seen.get["digest"])
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
