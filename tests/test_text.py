"""Tokenizer, name and number-printing expressions."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lexilink.functions.formatting import java_double
from lexilink.functions.text import base_name, is_hidden, python_query_words, query_words, split_lines, terms

TOKEN_CASES = [
    ("Hello, World!", ["hello", ",", "world", "!"]),
    ("don't stop", ["don", "'", "t", "stop"]),
    ("a_b 3.14", ["a_b", "3", ".", "14"]),
    ("a , ; b", ["a", ", ;", "b"]),
    ("  hi  ", ["hi"]),
    ("  -- hi .  ", ["  --", "hi", ".  "]),
    ("   ", ["   "]),
    ("", []),
    ("Café ÜBER", ["café", "über"]),
    ("x ##### y", ["x", "#####", "y"]),
    ("ΟΔΟΣ ΣΑΣ", ["οδος", "σας"]),
    ("a\tb", ["a", "b"]),
    ("İstanbul", ["i", "̇", "stanbul"]),
]


def test_terms_cut_lines_as_the_index_does(spark):
    df = spark.createDataFrame([(s,) for s, _ in TOKEN_CASES], "s string")
    got = [r.t for r in df.select(terms("s").alias("t")).collect()]
    assert got == [want for _, want in TOKEN_CASES]


def test_names_and_hidden_files(spark):
    rows = [("/a/b/c.txt",), ("/a/_SUCCESS",), ("/x/.y.crc",), ("plain",), ("/dir/",)]
    out = spark.createDataFrame(rows, "p string").select(base_name("p").alias("n"), is_hidden(base_name("p")).alias("h"))
    assert [(r.n, r.h) for r in out.collect()] == [
        ("c.txt", False), ("_SUCCESS", True), (".y.crc", True), ("plain", False), ("", False)
    ]


def test_query_words_match_in_jvm_and_python(spark):
    queries = ["the eran shen", "  The  ERAN shen shen ", "", "Σας ΣΑΣ", "elephant."]
    df = spark.createDataFrame([(q,) for q in queries], "q string")
    jvm = [r.w for r in df.select(query_words("q").alias("w")).collect()]
    assert jvm == [python_query_words(q) for q in queries]
    assert python_query_words(None) == []


def test_split_lines_handles_every_line_end(spark):
    # Bodies made up for the test, with mixed line ends.
    bodies = ["a\r\nb\rc\nd", "a\n", "", "\n", "x\n\n"]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r.l for r in df.select(split_lines("b").alias("l")).collect()]
    assert got == [["a", "b", "c", "d"], ["a"], [], [""], ["x", ""]]


def _java_text(value: float) -> str:
    """Brute-force reference: shortest round-trip digits laid out as Java prints doubles."""
    if value == 0.0:
        return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
    sign = "-" if value < 0 else ""
    _, digit_tuple, exponent = Decimal(repr(abs(value))).as_tuple()
    digits = "".join(map(str, digit_tuple)).lstrip("0")
    point = exponent + len(digits)
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(value) < 1e7:
        if point <= 0:
            return sign + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return sign + digits + "0" * (point - len(digits)) + ".0"
        return sign + digits[:point] + "." + digits[point:]
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point - 1}"


def test_java_double_is_shortest_round_trip(spark):
    rng = random.Random(7)
    values = [1e-4, 2e-3, 1e-3, 1e7, 9999999.0, 0.1 + 0.2, 1e23, 2.0 ** -44, 0.15, 100.0, -0.5, 2.5e7, 0.0, 1e-300]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(3000)]
    values += [rng.random() * 10 ** rng.randint(-6, 9) for _ in range(3000)]
    values = [v for v in values if math.isfinite(v)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [(r.v, r.s) for r in df.select("v", java_double("v").alias("s")).collect()]
    bad = [(v, s, _java_text(v)) for v, s in got if s != _java_text(v)]
    assert not bad, bad[:5]
    assert all(float(s) == v for v, s in got)


@pytest.mark.parametrize("value,text", [(1e-4, "1.0E-4"), (0.4771212547196624, "0.4771212547196624"), (2.0, "2.0"), (1e23, "1.0E23")])
def test_java_double_examples(spark, value, text):
    assert spark.createDataFrame([(value,)], "v double").select(java_double("v")).first()[0] == text


def test_utc_hour_ignores_the_session_time_zone(spark):
    from lexilink.functions.text import utc_hour

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT timestamp_seconds(1767228300) AS t")  # 2026-01-01 00:45 UTC
        got = df.select(F.unix_seconds(utc_hour("t")).alias("h")).first().h
        assert got == 1767225600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
