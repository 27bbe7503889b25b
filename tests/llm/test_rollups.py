"""Token totals follow inserts, deletes and revisions, and a repeated batch changes nothing."""

from __future__ import annotations

import os

import pytest

from lexilink.llm.rollups import commit, totals

COLUMNS = "op string, source string, lang string, tokenizer string, n_tokens long, old_tokens long, n_docs int"


def test_batches(spark, scratch):
    root = scratch + "/rollup"
    assert totals(spark, root).count() == 0
    first = [("insert", "a", "en", "v1", 10, None, 0), ("insert", "a", "en", "v1", 10, None, 0), ("insert", None, "de", "v1", None, None, 0),
             ("insert", "b", "en", "v1", 7, None, 0)]
    second = [("revise", "a", "en", "v1", 4, 10, 0), ("delete", "b", "en", "v1", 7, None, 0), ("insert", "a", "en", "v2", 3, None, 0)]
    commit(spark.createDataFrame(first, COLUMNS), root, 1)
    for _ in range(2):
        commit(spark.createDataFrame(second, COLUMNS), root, 2)
    expected = {("a", "en", "v1", 2, 14), (None, "de", "v1", 1, 0), ("a", "en", "v2", 1, 3)}
    assert {tuple(r) for r in totals(spark, root).collect()} == expected
    # A batch whose write stopped midway isn't counted, and is written anew.
    commit(spark.createDataFrame(first, COLUMNS), root, 3)
    os.remove(root + "/batch-3/_SUCCESS")
    assert {tuple(r) for r in totals(spark, root).collect()} == expected
    commit(spark.createDataFrame(first, COLUMNS).limit(0), root, 3)
    assert {tuple(r) for r in totals(spark, root).collect()} == expected


def test_unknown_change_fails(spark, scratch):
    with pytest.raises(Exception, match="unknown change"):
        commit(spark.createDataFrame([("drop", "a", "en", "v1", 1, 1, 0)], COLUMNS), scratch + "/r", 1)
