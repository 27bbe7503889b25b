"""Link-rank jobs: seeding a dump, stored and resumable iteration, saved states.

A stored run keeps, under one folder:

* ``seed`` - the seeded node rows ``title, links, rank`` (written once);
* ``edges`` - the merged, weighted edge table the steps read, in buckets of the source (written once);
* ``ranks/slot=0`` and ``ranks/slot=1`` - ``title, rank, step`` after the last
  two steps; a step overwrites the slot the step before did not use.

Only a committed write leaves data files, so the largest ``step`` found in the
slots always belongs to a complete state: a resumed run never reads a partly
written one, and the state of the step before stays intact while the next is
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lexilink.functions import wiki as W
from lexilink.operators import graph as G
from lexilink.operators import wiki as K
from lexilink.operators.ranking import top_k, top_k_per_group, with_position
from lexilink.operators.retrieval import tie_key
from lexilink.plans.wiki import DEFAULT_WORDS, dump_of, word_matches
from lexilink.session import cut_lineage, load_table, scratch_path
from lexilink.sources.buckets import read_bucketed, write_bucketed
from lexilink.sources.versions import committed, version_path

STEPS = 10


def seeded_state(dump: DataFrame) -> DataFrame:
    """Node rows of a dump seeded with ``1 / N``, N counting every line before any filter."""
    n_lines = dump.agg(F.count(F.lit(1)).alias("n_lines"))
    return G.seed(K.node_rows(dump), n_lines)


def last_finished_step(spark: SparkSession, store: str) -> tuple[int, int] | None:
    """``(step, slot)`` of the last step whose ranks were completely written, if any."""
    found = []
    for name in committed(spark, f"{store}/ranks"):
        row = spark.read.parquet(version_path(f"{store}/ranks", name)).select("step").first()
        if row:
            found.append((row.step, int(name.removeprefix("slot="))))
    return max(found, default=None)


def run_stored(
    state: DataFrame,
    store: str,
    steps: int = STEPS,
    stop_after: int | None = None,
    float32: bool = False,
    damping: float = G.DAMPING,
) -> DataFrame:
    """Iterate ``steps`` steps from ``state``, persisting every step under ``store``.

    A run that finds finished steps under ``store`` resumes after the last one.
    ``stop_after`` ends the run early after that step, as an interrupted run would.
    ``float32`` rounds every contribution to a 32-bit float before it is added.
    Returns ``title, rank`` after the last step run.
    """
    spark = state.sparkSession
    done = last_finished_step(spark, store)
    if done is None:
        state.write.mode("overwrite").parquet(f"{store}/seed")
        seed = spark.read.parquet(f"{store}/seed")
        edges = write_bucketed(G.edges(seed), f"{store}/edges", "src")
        ranks = _save(spark, store, 1, G.step_ranks(seed, float32, damping))
        current = 1
    else:
        current, slot = done
        ranks = spark.read.parquet(f"{store}/ranks/slot={slot}").select("title", "rank")
        edges = read_bucketed(spark, f"{store}/edges", "src")
    while current < steps and (stop_after is None or current < stop_after):
        current += 1
        ranks = _save(spark, store, current, G.edge_step(ranks, edges, float32, damping).select("title", "rank"))
    return ranks


def _save(spark: SparkSession, store: str, step: int, ranks: DataFrame) -> DataFrame:
    path = f"{store}/ranks/slot={step % 2}"
    ranks.withColumn("step", F.lit(step)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("title", "rank")


def wiki_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node rows of the dump with their links and the starting rank ``1 / N``."""
    return seeded_state(dump_of(spark, data_dir)).select("dump_file", "byte_pos", "title", "links", "rank")


def rank_dump(
    spark: SparkSession, data_dir: str, steps: int = STEPS, store: str | None = None, damping: float = G.DAMPING
) -> DataFrame:
    """``title, rank`` after ``steps`` steps over the dump, stored under ``store`` (or a fresh folder)."""
    state = seeded_state(dump_of(spark, data_dir))
    return run_stored(state, store or scratch_path(spark, "link-rank"), steps, damping=damping)


def rank_wiki_dump(
    spark: SparkSession, data_dir: str, k: int | None = None, damping: float = G.DAMPING
) -> DataFrame:
    """Every node title ranked by ten steps of the link-rank iteration, or only the first ``k``."""
    return _in_order(rank_dump(spark, data_dir, damping=damping), tie_key("rank", 12), k)


def _in_order(ranks: DataFrame, key: F.Column, k: int | None) -> DataFrame:
    """``position, title, rank`` by descending key, ties by title; with ``k`` the others are not sorted."""
    order = key.desc(), F.col("title").asc()
    ranked = with_position(ranks, *order) if k is None else top_k(ranks, k, *order)
    return ranked.select("position", "title", "rank")


def pagerank_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten steps run as four, a stop, and a resumed run from the stored state."""
    store = scratch_path(spark, "link-rank-restart")
    state = seeded_state(dump_of(spark, data_dir))
    run_stored(state, store, STEPS, stop_after=4)
    return run_stored(state, store, STEPS).select("title", "rank")


def pagerank_until_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-9, max_steps: int = 500
) -> DataFrame:
    """Iterate until no title's rank moves by more than ``tolerance`` (at most ``max_steps``).

    Each step carries every title's change next to its new rank. A step is
    written to the shared checkpoint folder, which cuts its lineage, and the
    largest change, a single number, is observed while the step is written.
    """
    state = seeded_state(dump_of(spark, data_dir))
    seed = state.groupBy("title").agg(F.max("rank").alias("_before"))
    root = scratch_path(spark, "link-rank-converge")
    edges = write_bucketed(G.edges(state), f"{root}/edges", "src")
    first = G.step_ranks(state).join(seed, "title").withColumn("change", F.abs(F.col("rank") - F.col("_before")))
    # Steps alternate between two slots; a step reads the slot the other one wrote.
    ranks, change = _write_step(first.select("title", "rank", "change"), f"{root}/slot=1")
    n = 1
    while change > tolerance and n < max_steps:
        n += 1
        ranks, change = _write_step(G.edge_step(ranks.select("title", "rank"), edges), f"{root}/slot={n % 2}")
    return ranks.select("title", "rank", F.lit(n).cast("bigint").alias("n_steps"))


def _write_step(ranks: DataFrame, path: str) -> tuple[DataFrame, float]:
    """Write a step's ranks and return them with the largest change, observed during the write."""
    observed = Observation("step")
    ranks.observe(observed, F.max("change").alias("largest")).write.mode("overwrite").parquet(path)
    largest = observed.get.get("largest")
    return ranks.sparkSession.read.parquet(path), float(largest) if largest is not None else 0.0


def pagerank_boosted_word_search(spark: SparkSession, data_dir: str, words: str = DEFAULT_WORDS) -> DataFrame:
    """Pages whose bodies use any of ``words``, ordered by their rank after ten steps."""
    dump = dump_of(spark, data_dir)
    wanted = [w for w in words.split(" ") if w]
    matches = word_matches(dump, wanted)
    ranks = rank_dump(spark, data_dir)
    joined = matches.join(ranks, "title", "left")
    ranked = with_position(joined, tie_key("rank", 12).desc_nulls_last(), F.col("page_id").asc())
    return ranked.select("position", "page_id", "title", "rank")


def best_pages_of_words(dump: DataFrame, k: int = 10, steps: int = STEPS) -> DataFrame:
    """``word, position, page_id, rank``: for each word the ``k`` pages of highest link rank that use it.

    A page id has the highest rank of all titles on its lines; ids without a
    title are left out. Contributions are 32-bit floats. Each word's pages are cut
    to ``k`` before they are shuffled, so no full posting list is built.
    """
    dump = cut_lineage(dump)
    ranks = run_stored(seeded_state(dump), scratch_path(dump.sparkSession, "link-rank-pages"), steps, float32=True)
    titled = dump.select(W.page_id("line").alias("page_id"), W.title("line").alias("title")).dropna().distinct()
    pages = titled.join(ranks, "title").groupBy("page_id").agg(F.max("rank").alias("rank"))
    pairs = K.word_page_pairs(dump).join(pages, "page_id")
    best = top_k_per_group(pairs, ["word"], k, tie_key("rank", 12).desc(), F.col("page_id").asc())
    return best.select("word", "position", "page_id", "rank")


# Saved-state jobs: a state table ``title, links, rank`` whose titles may repeat.


def state_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rank_state").select("title", "links", "rank")


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank each saved row sends along each of its link occurrences."""
    return G.contributions(state_of(spark, data_dir))


def merge_duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rows sharing a title merged into one adjacency row."""
    return G.merge_rows(state_of(spark, data_dir))


def pagerank_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One step applied to the saved state, with each title's merged out-degree."""
    state = state_of(spark, data_dir)
    degree = state.groupBy("title").agg(F.sum(F.size("links")).cast("bigint").alias("out_degree"))
    return G.step_ranks(state).join(degree, "title").select("title", "rank", "out_degree")


def pagerank_from_state(spark: SparkSession, data_dir: str, steps: int = STEPS, store: str | None = None) -> DataFrame:
    """Ten more steps from the saved state, each one stored so a stop can resume."""
    return run_stored(state_of(spark, data_dir), store or scratch_path(spark, "link-rank-state"), steps)


def pagerank_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten more steps from the saved state with each contribution rounded to a 32-bit float."""
    return run_stored(state_of(spark, data_dir), scratch_path(spark, "link-rank-state"), STEPS, float32=True)


def sort_page_ranks(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Saved rows by descending rank, ties by title, or only the first ``k``; links dropped."""
    return _in_order(state_of(spark, data_dir).select("title", "rank"), F.col("rank"), k)
