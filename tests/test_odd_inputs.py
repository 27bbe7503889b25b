"""Inputs that are rare in practice: line separators in markup, tabs in names, number spellings, half-written steps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lexilink.functions import wiki as W
from lexilink.operators.retrieval import rank_hits
from lexilink.plans.linkrank import run_stored
from lexilink.plans.wiki import wiki_islands
from lexilink.sources.stored import malformed_term_scores, parse_term_scores


def test_markup_may_hold_line_separators(spark):
    line = "<title>A b</title> <id>7</id><text a>x\u0085[[T u]]\ry</text>"
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(W.title("line"), W.page_id("line"), W.bodies("line"), W.links("line")).first()
    assert tuple(row) == ("A b", 7, ["x\u0085[[T u]]\ry"], ["T u"])


def test_stored_numbers_and_names(spark):
    values = {"1.5": True, "1.0E-4": True, "-2": True, "1.0d": False, "2f": False, "0x1p3": False, "NaN": False, "1e999": False}
    lines = [("f", i, f"t#####a\tb\t{v}") for i, v in enumerate(values)]
    df = spark.createDataFrame(lines, "src_file string, byte_pos long, line string")
    good = parse_term_scores(df).collect()
    assert {r.byte_pos for r in good} == {i for i, ok in enumerate(values.values()) if ok}
    assert {r.doc_name for r in good} == {"a\tb"}
    assert malformed_term_scores(df).count() == 5


def test_restart_ignores_a_half_written_step(spark, scratch):
    state = spark.createDataFrame(
        [(c, [chr(ord("a") + (i * 7 + j) % 26) for j in range(3)], 1.0) for i, c in enumerate("abcdefghijklmnopqrstuvwxyz")],
        "title string, links array<string>, rank double",
    )
    expected = {r.title: r.rank for r in run_stored(state, scratch + "/whole", 10).collect()}
    run_stored(state, scratch + "/cut", 10, stop_after=5)
    os.remove(scratch + "/cut/ranks/slot=1/_SUCCESS")
    parts = sorted(f for f in os.listdir(scratch + "/cut/ranks/slot=1") if f.startswith("part-"))
    os.remove(f"{scratch}/cut/ranks/slot=1/{parts[0]}")
    assert {r.title: r.rank for r in run_stored(state, scratch + "/cut", 10).collect()} == pytest.approx(expected)


def test_best_hits_equal_the_start_of_the_ranking(spark):
    hits = spark.range(500).select(F.concat(F.lit("d"), F.col("id")).alias("doc_name"), (F.col("id") % 13 / 7).alias("score"))
    whole = [tuple(r) for r in rank_hits(hits).orderBy("position").limit(10).collect()]
    assert [tuple(r) for r in rank_hits(hits, k=10).orderBy("position").collect()] == whole


def test_islands(spark, scratch):
    page = "<title>{}</title> <id>1</id><text>{}</text>"
    pages = [("A", "[[B]] [[x]]"), ("B", ""), ("C", "[[x]]"), ("D", "[[B]]"), ("E", "[[E]]"), ("", "[[A]] [[C]]")]
    rows = [("d", i, page.format(*p)) for i, p in enumerate(pages)]
    spark.createDataFrame(rows, "dump_file string, byte_pos long, line string").write.parquet(scratch + "/wiki_lines.parquet")
    found = {tuple(r) for r in wiki_islands(spark, scratch).collect()}
    assert found == {("A", "A", 3), ("B", "A", 3), ("D", "A", 3), ("C", "C", 1), ("E", "E", 1)}
