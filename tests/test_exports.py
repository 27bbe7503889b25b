"""Stored outputs: text exports, sorted index tables and quarantine tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lexilink.plans import corpus, exports, linkrank, stored, wiki


def _text_lines(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().split("\n")[:-1]
    return lines


def test_doc_word_count_refuses_existing_output(spark, sf0001, scratch):
    out = f"{scratch}/counts"
    result = exports.export_doc_word_count(spark, sf0001, out)
    assert result["lines"] == corpus.doc_word_count(spark, sf0001).count()
    with pytest.raises(AnalysisException):
        exports.export_doc_word_count(spark, sf0001, out)


def test_term_count_lines_split_back_and_rejects_are_quarantined(spark, sf0001, scratch):
    out = f"{scratch}/export"
    result = exports.export_term_counts_text(spark, sf0001, out)
    counts = {(r.term, r.doc_name): r["count"] for r in corpus.doc_word_count(spark, sf0001).collect()}
    back = {}
    for line in _text_lines(f"{out}/lines"):
        key, _, value = line.rpartition("\t")
        term, _, doc = key.rpartition("#####")
        back[(term, doc)] = int(value)
    quarantined = {(r.term, r.doc_name): r["count"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert result["quarantined"] == len(quarantined)
    assert {**back, **quarantined} == counts
    assert all(d.startswith("#") or "#####" in d or any(c in d for c in "\t\r\n") for _, d in quarantined)


def test_index_is_stored_sorted_by_term(spark, sf0001, scratch):
    out = f"{scratch}/tfidf"
    result = exports.store_tfidf_index(spark, sf0001, out)
    assert result["index"] == corpus.tfidf_index(spark, sf0001).count()
    ranges = []
    for part in sorted(glob.glob(f"{out}/index/part-*.parquet")):
        terms = [r.term for r in spark.read.parquet(part).select("term").collect()]
        assert terms == sorted(terms)
        if terms:
            ranges.append((terms[0], terms[-1]))
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    lookup = exports.read_stored_index(spark, f"{out}/index").filter(F.col("term") == "the")
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,the)]" in plan


def test_ranked_hits_are_written_in_position_order(spark, sf0001, scratch):
    out = f"{scratch}/hits"
    exports.export_ranked_hits(spark, sf0001, out)
    ranked = sorted(stored.rank_stored_hits(spark, sf0001).collect(), key=lambda r: r.position)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert [l.split("\t")[0] for l in _text_lines(out)] == [r.doc_name for r in ranked]
    exports.export_ranked_hits(spark, sf0001, out)
    assert len(_text_lines(out)) == len(ranked)


def test_quarantines_hold_exactly_the_unusable_rows(spark, sf0001, scratch):
    audit = exports.store_dump_audit(spark, sf0001, f"{scratch}/audit")
    not_ok = wiki.wiki_dump_audit(spark, sf0001).filter(F.col("status") != "ok").count()
    assert audit["quarantined"] == not_ok
    parsed = exports.store_parsed_index(spark, sf0001, f"{scratch}/index")
    total = spark.read.parquet(os.path.join(sf0001, "index_lines.parquet")).count()
    assert parsed["rows"] + parsed["quarantined"] == total
    hits = exports.export_stored_search(spark, sf0001, f"{scratch}/search")
    assert hits["skipped_malformed"] == parsed["quarantined"]


def test_rank_export_and_seeded_graph(spark, sf0001, scratch):
    result = exports.rank_and_export_dump(spark, sf0001, f"{scratch}/rank")
    assert result["lines"] == linkrank.rank_wiki_dump(spark, sf0001).count()
    seeded = exports.store_seeded_graph(spark, sf0001, f"{scratch}/seed")
    assert seeded["rows"] == linkrank.wiki_link_graph(spark, sf0001).count()


def test_other_exports(spark, sf0001, scratch):
    tf = exports.export_term_frequency(spark, sf0001, f"{scratch}/tf")
    assert tf["lines"] == corpus.term_frequency(spark, sf0001).count()
    hits = exports.store_parsed_hits(spark, sf0001, f"{scratch}/hits")
    total = spark.read.parquet(os.path.join(sf0001, "hit_lines.parquet")).count()
    assert hits["rows"] + hits["quarantined"] == total
    postings = exports.export_wiki_postings(spark, sf0001, f"{scratch}/postings")
    assert postings["lines"] == wiki.wiki_inverted_index(spark, sf0001).count()
    ranks = exports.export_sorted_page_ranks(spark, sf0001, f"{scratch}/ranks")
    assert ranks["lines"] == spark.read.parquet(os.path.join(sf0001, "rank_state.parquet")).count()
    problems = exports.store_corpus_problems(spark, sf0001, f"{scratch}/problems")
    assert problems["quarantined"] > 0
    refreshed = exports.store_refreshed_index(spark, sf0001, f"{scratch}/refreshed")
    assert refreshed["index"] > 0
    state = exports.export_rank_state(spark, sf0001, f"{scratch}/state")
    assert state["rows"] == ranks["lines"]


def test_written_term_scores_read_back(spark, scratch):
    from lexilink.sources import stored as S

    rows = [("#", "a.txt", 1.0), ("#####", "a.txt", 1e-4), ("x y", "b c.md", 0.4771212547196624)]
    df = spark.createDataFrame(rows, "term string, doc_name string, wf double")
    S.write_term_scores(df, f"{scratch}/w", "wf")
    back = S.parse_term_scores(S.read_text_lines(spark, f"{scratch}/w")).collect()
    assert sorted((r.term, r.doc_name, r.value) for r in back) == sorted(rows)
