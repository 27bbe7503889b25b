"""Stored text layouts: writing, parsing, quarantining and round trips."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from lexilink.sources import stored as S


def _lines(spark, lines):
    return spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "src_file string, byte_pos bigint, line string")


def test_term_rows_split_at_the_last_delimiters(spark):
    lines = ["hadoop#####a.txt\t2", "######a.txt\t1.0", "##########a.txt\t1.0", "a######b.txt\t1",
             "no tab here", "x#####y\tNaN", "x#####y\tabc", "tab\tin#####doc\t0.5", ""]
    good = [(r.term, r.doc_name, r.value) for r in S.parse_term_scores(_lines(spark, lines)).orderBy("byte_pos").collect()]
    assert good == [("hadoop", "a.txt", 2.0), ("#", "a.txt", 1.0), ("#####", "a.txt", 1.0), ("a#", "b.txt", 1.0),
                    ("tab\tin", "doc", 0.5)]
    bad = [r.byte_pos for r in S.malformed_term_scores(_lines(spark, lines)).collect()]
    assert sorted(bad) == [4, 5, 6, 8]


def test_doc_rows(spark):
    lines = ["a.txt\t1.0E-4", "a.txt\t2", "\t1", "x\ty\tz", "b\tinf", "c\t0.5"]
    good = [(r.doc_name, r.score) for r in S.parse_doc_scores(_lines(spark, lines)).orderBy("byte_pos").collect()]
    assert good == [("a.txt", 1e-4), ("a.txt", 2.0), ("c", 0.5)]


def test_term_scores_refuse_existing_output(spark, scratch):
    df = spark.createDataFrame([("hadoop", "a.txt", 2)], "term string, doc_name string, count bigint")
    out = f"{scratch}/counts"
    S.write_term_scores(df, out, "count")
    text = [r.value for r in spark.read.text(out).collect()]
    assert text == ["hadoop#####a.txt\t2"]
    with pytest.raises(AnalysisException):
        S.write_term_scores(df, out, "count")


def test_doc_scores_are_written_in_position_order(spark, scratch):
    rows = [(i, f"d{i:04d}", 1.0 / (i + 1)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "position bigint, doc_name string, score double").repartition(5)
    out = f"{scratch}/hits"
    S.write_doc_scores(df, out)
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    assert [l.split("\t")[0] for l in lines] == [f"d{i:04d}" for i in range(1, 400)]
    assert lines[0] == "d0001\t0.5"


def test_state_round_trip_through_sequence_file(spark, scratch):
    rows = [("C", ["A", "C"], 0.2), ("D", [], 0.2), ("X", [""], 0.2), ("C", ["Z"], 1e-4), ("E", ["a", "b"], 3.141592653589793)]
    state = spark.createDataFrame(rows, "title string, links array<string>, rank double")
    pairs = {(r.key, r.value) for r in S.state_pairs(state).collect()}
    assert ("C", "A₩₩₩₩C₩₩₩₩0.2") in pairs and ("D", "0.2") in pairs and ("X", "₩₩₩₩0.2") in pairs
    out = f"{scratch}/state"
    S.write_state(state, out)
    back = sorted((r.title, tuple(r.links), r.rank) for r in S.read_state(spark, out).collect())
    assert back == sorted((t, tuple(l), r) for t, l, r in rows)


def test_postings_lines_sorted_within_files(spark, scratch):
    df = spark.createDataFrame([("b", "b\t1,2"), ("a", "a\t3"), ("c", "c\t4")], "word string, line string").coalesce(1)
    out = f"{scratch}/postings"
    S.write_postings(df, out)
    assert [r.value for r in spark.read.text(out).collect()] == ["a\t3", "b\t1,2", "c\t4"]


def test_names_the_layout_cannot_carry_stop_the_write(spark, scratch):
    df = spark.createDataFrame([("a", "x.txt", 1), ("a", "#####.txt", 2)], "term string, doc_name string, count long")
    with pytest.raises(Exception, match="cannot carry the name"):
        S.write_term_scores(df, scratch + "/bad", "count")
