"""Wiki extraction, the page index and the link-rank iteration on small dumps worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexilink.operators import graph as G
from lexilink.operators import wiki as K
from lexilink.plans.linkrank import run_stored, seeded_state, sort_page_ranks
from lexilink.session import cut_lineage
from lexilink.sources.buckets import read_bucketed, write_bucketed

# A made-up four-page dump plus one blank line, so N is 5.
DUMP = [
    '<title>A</title> <id>10</id><text xml:space="preserve">Red fox [[B]] [[B]] [[C]] [[Gone]]</text>',
    "<title>B</title><id>2</id><text>red fox2go [[C]] [[A|alias]]</text>",
    "<title>C</title> <id>3</id><text>café_bar [[A]]</text><text>[[C]]</text>",
    "<title>D</title><ns>0</ns><id>4</id><text>orphan fox</text>",
    "",
]


def _dump(spark, lines):
    return spark.createDataFrame([("d", i, line) for i, line in enumerate(lines)], "dump_file string, byte_pos bigint, line string")


def test_inverted_index(spark):
    index = {r.word: r.page_ids for r in K.inverted_index(_dump(spark, DUMP)).collect()}
    assert index == {
        "A": [2, 3], "B": [10], "C": [2, 3, 10], "Gone": [10], "Red": [10], "alias": [2],
        "bar": [3], "caf": [3], "fox": [2, 10], "go": [2], "red": [2],
    }


def test_posting_segments_make_up_the_index(spark):
    dump = _dump(spark, [f"<title>P</title><id>{i}</id><text>fox {'den' * (i % 3)}</text>" for i in (-7, -1, 0, 3, 9, 10, 11, 25)])
    segments = K.posting_segments(dump, width=10)
    assert all(len(r.page_ids) <= 10 and {i // 10 for i in r.page_ids} == {r.segment} for r in segments.collect())
    assert segments.filter("word = 'fox'").count() == 4
    assert sorted(K.joined_segments(segments).collect()) == sorted(K.inverted_index(dump).collect())


@pytest.mark.parametrize(
    "line,title,links",
    [
        ("<title>X</title><title>Y</title><text>[[Z]]</text>", "Y", ["Z"]),
        ("<title></title><text>[[Z]]</text>", None, ["Z"]),
        ("<title>X</title>[[Z]]", "X", []),
        ("<title>X</title><text>[[]] [[Z]]</text>", "X", ["", "Z"]),
        ("<title>X</title><text>[[File:p|see [[Z]] q]]</text>", "X", ["File:p|see [[Z"]),
    ],
)
def test_titles_and_links(spark, line, title, links):
    row = K.link_rows(_dump(spark, [line])).groupBy("title").agg(F.collect_list("target").alias("t")).collect()
    titles = K.with_titles(_dump(spark, [line])).first().title
    assert titles == title
    assert (row[0].t if row else []) == links


def test_page_ids(spark):
    lines = ["<title>A</title> <id>10</id>", "<title>A</title>\t<id>10</id>", "<title>A</title><id>x12</id>",
             "<title>A</title><id>+7</id>", "<title>A</title><id>99999999999999999999</id>"]
    got = [r.page_id for r in K.with_page_ids(_dump(spark, lines)).orderBy("byte_pos").collect()]
    assert got == [10, None, None, 7, None]


def _ranks(spark, lines, steps):
    state = seeded_state(_dump(spark, lines))
    return {r.title: r.rank for r in G.iterate(state, steps).collect()}


def test_link_rank_matches_hand_computed_steps(spark):
    one = _ranks(spark, DUMP, 1)
    assert one == pytest.approx({"A": 0.235, "B": 0.235, "C": 0.3625, "D": 0.15})
    two = _ranks(spark, DUMP, 2)
    assert two == pytest.approx({"A": 0.3040625, "B": 0.249875, "C": 0.453875, "D": 0.15})
    ten = _ranks(spark, DUMP, 10)
    assert ten == pytest.approx({"A": 0.426002373, "B": 0.329616477, "C": 0.655033465, "D": 0.15}, abs=1e-9)


def test_duplicate_titles_spread_their_own_seed_before_merging(spark):
    lines = ["<title>X</title><text>[[Y]]</text>", "<title>X</title><text>[[Z]] [[Z]] [[Z]]</text>",
             "<title>Y</title><text>[[X]]</text>", "<title>Z</title><text></text>"]
    assert _ranks(spark, lines, 1) == pytest.approx({"X": 0.3625, "Y": 0.3625, "Z": 0.3625})
    assert _ranks(spark, lines, 2) == pytest.approx({"X": 0.458125, "Y": 0.22703125, "Z": 0.38109375})


def test_stored_run_resumes_to_the_same_ranks(spark, scratch):
    state = seeded_state(_dump(spark, DUMP))
    store = f"{scratch}/store"
    partial = {r.title: r.rank for r in run_stored(state, store, 10, stop_after=4).collect()}
    assert partial == pytest.approx(_ranks(spark, DUMP, 4))
    resumed = {r.title: r.rank for r in run_stored(state, store, 10).collect()}
    assert resumed == pytest.approx(_ranks(spark, DUMP, 10))
    written = {r.slot: r.step for r in spark.read.parquet(f"{store}/ranks").select("slot", "step").distinct().collect()}
    assert written == {0: 10, 1: 9}


def test_contributions_sum_to_rank(spark):
    state = spark.createDataFrame(
        [("a", ["b", "b", "", "a"], 0.4), ("b", [], 0.2), ("a", ["c"], 0.1)], "title string, links array<string>, rank double"
    )
    sums = G.contributions(state).groupBy("title").agg(F.sum("contribution").alias("s")).collect()
    assert {r.title: r.s for r in sums} == pytest.approx({"a": 0.5})
    merged = {r.title: (r.links, r.n_rows) for r in G.merge_rows(state).collect()}
    assert merged == {"a": (["", "a", "b", "b", "c"], 2), "b": ([], 1)}


def test_audit_classes(spark):
    lines = ["", "  ", "<siteinfo>", "<title>A</title><id>1</id>", "<title>B</title><ns>0</ns><id>2</id>"]
    got = [r.status for r in K.audit(_dump(spark, lines)).orderBy("byte_pos").collect()]
    assert got == ["blank", "blank", "no_title", "ok", "no_id"]


def test_single_precision_shares_stay_close_to_doubles(spark):
    state = seeded_state(_dump(spark, DUMP))
    doubles = {r.title: r.rank for r in G.iterate(state, 10).collect()}
    singles = {r.title: r.rank for r in G.iterate(state, 10, float32=True).collect()}
    assert singles == pytest.approx(doubles, rel=1e-6)
    assert singles != doubles


def test_first_pages_equal_the_full_ranking(spark, sf0001):
    # Saved titles may repeat with equal ranks, so whole rows are compared.
    ranked = sort_page_ranks(spark, sf0001).orderBy("position").limit(10).collect()
    assert sort_page_ranks(spark, sf0001, k=10).orderBy("position").collect() == ranked


def test_edges_stay_where_they_are(spark, scratch):
    state = seeded_state(_dump(spark, DUMP))
    edges = write_bucketed(G.edges(state), f"{scratch}/edges", "src")
    assert sorted(edges.collect()) == sorted(G.edges(state).select(*edges.columns).collect())
    ranks = cut_lineage(G.step_ranks(state))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for table in (edges, read_bucketed(spark, f"{scratch}/edges", "src")):
            plan = G.edge_step(ranks, table)._jdf.queryExecution().executedPlan().toString()
            # One exchange for the ranks, one for what each page receives.
            assert plan.count("Exchange hashpartitioning(src") == 1 and plan.count("Exchange") == 2, plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_damping_factor(spark):
    state = spark.createDataFrame([("a", ["b"], 1.0), ("b", ["a", "c"], 1.0)], "title string, links array<string>, rank double")
    ranks = {r.title: r["rank"] for r in G.iterate(state, 2, damping=0.5).collect()}
    # After step 1 a has 0.75 and b has 1; step 2 sends 0.5 to a and 0.75 to b.
    assert ranks == {"a": 0.75, "b": 0.875}


def test_a_rank_step_keeps_ranks_off_the_driver(spark):
    ranks = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "title string, rank double")
    state = spark.createDataFrame([("a", ["b"], 1.0), ("b", ["a", "b"], 1.0)], "title string, links array<string>, rank double")
    stepped = G.edge_step(ranks, cut_lineage(G.edges(state)))
    assert {r.title: round(r.rank, 9) for r in stepped.collect()} == {"a": 0.575, "b": 1.425}
    assert "Broadcast" not in stepped._jdf.queryExecution().executedPlan().toString()
