"""Change feeds, in-place corpus upserts, incremental refresh and path validation."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from lexilink.operators.validation import problem_paths

T0 = dt.datetime(2026, 1, 1)
FEED_SCHEMA = "change_id bigint, path string, op string, body string, changed_at timestamp"


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_problem_paths_first_reason_wins(spark):
    files = spark.createDataFrame(
        [("/a/_SUCCESS",), ("/a/x.txt",), ("/b/x.txt",), ("/a/Y.txt",), ("/b/y.txt",), ("/a/empty.txt",), ("/a/#h.txt",), ("/a/ok.txt",)],
        "path string",
    )
    lines = spark.createDataFrame(
        [(p, 0, "t") for p in ["/a/x.txt", "/b/x.txt", "/a/Y.txt", "/b/y.txt", "/a/#h.txt", "/a/ok.txt", "/a/stray.txt"]],
        "path string, byte_pos bigint, line string",
    )
    got = {r.path: r.reason for r in problem_paths(files, lines).collect()}
    assert got == {"/a/_SUCCESS": "hidden", "/a/x.txt": "name_clash", "/b/x.txt": "name_clash", "/a/Y.txt": "case_clash",
                   "/b/y.txt": "case_clash", "/a/empty.txt": "empty", "/a/#h.txt": "unexportable", "/a/stray.txt": "unlisted"}
