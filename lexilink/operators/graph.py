"""Link-rank iteration over a page graph.

State rows are ``title, links, rank``; several rows may share a title until
they are merged. One step:

* every row sends ``rank / size(links)`` along each link occurrence (repeats,
  self-links, empty and missing targets all count toward the degree);
* every title that has a row gets ``0.15 + 0.85 * received``, or ``1 - d + d * received``
  with another damping factor ``d``;
* rows sharing a title merge into one, pooling their links;
* rank sent to a target that is not a title is lost.

The teleport term is 0.15, not 0.15 / N, so ranks do not sum to one; a fixed
number of steps from the 1 / N seed is part of the answer.

After the first step the graph no longer changes, so the iteration keeps it as
a weighted edge table ``src, dst, weight`` (repeats collapsed into the weight,
edges to non-titles dropped once) and carries only ``title, rank`` between
steps. The edges are stored in buckets of their source, so that only ranks move.
Each step is one join and one aggregate whose map-side partial sums
absorb hub pages; the ranks are cut from their lineage after every step by a
reliable checkpoint or by a written state table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexilink.session import cut_lineage, scratch_path
from lexilink.sources.buckets import write_bucketed

DAMPING = 0.85


def seed(nodes: DataFrame, n_lines: DataFrame) -> DataFrame:
    """Give every node row the starting rank ``1 / N`` from the one-row ``n_lines`` table."""
    # The line count is a single row, so broadcasting it is always bounded.
    with_n = nodes.crossJoin(F.broadcast(n_lines.select("n_lines")))
    return with_n.withColumn("rank", F.lit(1.0) / F.col("n_lines")).drop("n_lines")


def contributions(state: DataFrame, float32: bool = False) -> DataFrame:
    """``title, pos, target, contribution``: the rank each row sends along each link.

    The division happens after the explode, so rows without links never divide
    by zero. ``float32`` rounds each contribution to a 32-bit float.
    """
    sent = state.select("title", "rank", F.size("links").alias("_degree"), F.posexplode("links").alias("pos", "target"))
    return sent.select(
        "title",
        F.col("pos").cast("bigint").alias("pos"),
        "target",
        _share(F.col("rank"), F.col("_degree"), float32).alias("contribution"),
    )


def merge_rows(state: DataFrame) -> DataFrame:
    """``title, links, n_rows``: rows sharing a title merged, links pooled and sorted."""
    return state.groupBy("title").agg(
        F.sort_array(F.flatten(F.collect_list("links"))).alias("links"), F.count(F.lit(1)).alias("n_rows")
    )


def _received(contrib: DataFrame) -> DataFrame:
    return contrib.groupBy(F.col("target").alias("title")).agg(F.sum("contribution").alias("_received"))


def _new_rank(damping: float) -> F.Column:
    # Rounded, since 1 - 0.85 isn't the double 0.15.
    return F.lit(round(1 - damping, 12)) + F.lit(damping) * F.coalesce(F.col("_received"), F.lit(0.0))


def step_ranks(state: DataFrame, float32: bool = False, damping: float = DAMPING) -> DataFrame:
    """One step from any state, keeping only ``title, rank`` (one row per title)."""
    titles = state.select("title").distinct()
    received = _received(contributions(state, float32))
    return titles.join(received, "title", "left").select("title", _new_rank(damping).alias("rank"))


def edges(state: DataFrame) -> DataFrame:
    """``src, dst, n, degree, weight, own``: the merged graph of a state, merged or not.

    Rows sharing a title pool their links; repeated links collapse into the
    weight, the share of the source's rank that travels along the edge, and
    links to targets that are not titles are dropped. No link list is ever
    gathered: pairs come from exploding each row and the out-degree is a sum
    of row sizes. Every title also gets an ``own`` edge to itself of weight 0,
    so that each title appears in a step's aggregate (with no separate join for
    titles that nobody links to) and carries its previous rank into it.
    """
    titles = state.select("title").distinct()
    degree = state.groupBy(F.col("title").alias("src")).agg(F.sum(F.size("links")).alias("_degree"))
    pairs = state.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
    kept = pairs.join(titles.withColumnRenamed("title", "dst"), "dst", "left_semi")
    weighted = (
        kept.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
        .join(degree.withColumnRenamed("_degree", "degree"), "src")
        .select("src", "dst", "n", "degree", (F.col("n") / F.col("degree")).alias("weight"), F.lit(False).alias("own"))
    )
    own = titles.select(
        F.col("title").alias("src"),
        F.col("title").alias("dst"),
        F.lit(0).cast("bigint").alias("n"),
        F.lit(1).cast("bigint").alias("degree"),
        F.lit(0.0).alias("weight"),
        F.lit(True).alias("own"),
    )
    return weighted.unionByName(own)


def _share(rank: F.Column, degree: F.Column, float32: bool) -> F.Column:
    share = rank / degree
    return share.cast("float").cast("double") if float32 else share


def edge_step(
    ranks: DataFrame, graph_edges: DataFrame, float32: bool = False, damping: float = DAMPING
) -> DataFrame:
    """One step over a merged graph: ``title, rank, change`` from ``title, rank`` and the edges.

    ``change`` is the absolute difference to the title's previous rank. The step
    is one join and one aggregate keyed by the target title. With ``float32``
    each occurrence's share ``rank / degree`` is rounded to a 32-bit float
    before it is added, as states produced with single-precision shares were.
    """
    # A broadcast would bring all ranks to the driver in every step.
    sent = graph_edges.join(ranks.withColumnRenamed("title", "src").hint("merge"), "src")
    contribution = (
        F.col("n") * _share(F.col("rank"), F.col("degree"), True) if float32 else F.col("rank") * F.col("weight")
    )
    received = sent.groupBy(F.col("dst").alias("title")).agg(
        F.sum(contribution).alias("_received"),
        F.max(F.when(F.col("own"), F.col("rank"))).alias("_before"),
    )
    return received.select(
        "title", _new_rank(damping).alias("rank"), F.abs(_new_rank(damping) - F.col("_before")).alias("change")
    )


def iterate(
    state: DataFrame,
    steps: int,
    on_step: Callable[[int, DataFrame], DataFrame] | None = None,
    first_step: int = 1,
    float32: bool = False,
    damping: float = DAMPING,
) -> DataFrame:
    """Run steps ``first_step .. steps`` from ``state`` and return ``title, rank``.

    ``on_step(k, ranks)`` stores the ranks after step ``k`` and returns a
    DataFrame that reads them back; without it the ranks are checkpointed.
    """
    if first_step > steps:
        return state.groupBy("title").agg(F.first("rank").alias("rank"))
    keep = on_step or (lambda k, ranks: cut_lineage(ranks))
    graph_edges = write_bucketed(edges(state), scratch_path(state.sparkSession, "edges"), "src")
    ranks = keep(first_step, step_ranks(state, float32, damping))
    for k in range(first_step + 1, steps + 1):
        ranks = keep(k, edge_step(ranks, graph_edges, float32, damping).select("title", "rank"))
    return ranks
