"""Boilerplate lines go, with or without variable fields; copied and clean documents stay whole."""

from __future__ import annotations

import random

from lexilink.llm.lines import documents_without_boilerplate, drop_template_lines


def test_templates(spark):
    rng = random.Random(4)
    prose = lambda: " ".join(f"{rng.choice('abcdef')}{rng.choice('ghijk')}{rng.choice('lmnop')}{rng.choice('qrstu')}" for _ in range(9))
    rows, clean = [], {}
    for i in range(60):
        body = [prose(), prose(), prose()]
        clean[i] = "\n".join(body)
        notice = ["All rights reserved worldwide today", f"Posted on the day {i} by {prose().split()[0]} in the news section", f"Page 17 of {i} pages"][i % 3]
        body.insert(rng.randint(0, 3), notice)
        rows.append((i, "\n".join(body), 0))
    copied = "\n".join([prose(), "one line that only copies share", prose()])
    rows += [(100 + i, copied, 0) for i in range(50)]
    clean |= {100 + i: copied for i in range(50)}
    odd = {200: None, 201: "", 202: "\n\n", 203: "x " * 20000, 204: "All rights reserved worldwide today"}
    rows += [(k, t, 0) for k, t in odd.items()]
    clean |= odd | {204: ""}
    df = spark.createDataFrame(rows, "doc_id long, text string, place int")
    out = {r.doc_id: r for r in drop_template_lines(df).collect()}
    assert {k: r.text for k, r in out.items()} == clean
    assert (out[0].n_lines, out[0].n_dropped, out[200].n_lines, out[204].n_dropped) == (4, 1, 0, 1)
    assert drop_template_lines(df.limit(0)).count() == 0


def _prose(rng, n=9):
    """Made-up words."""
    return " ".join("".join(rng.choice(part) for part in ("abcdef", "ghijk", "lmnop", "qrstu")) for _ in range(n))


def test_whole_blocks(spark):
    """Notices with fixed neighbours go too: blocks of lines and lines between blank ones. Changed copies stay."""
    rng = random.Random(5)
    footer = ["Thank you for reading this page", "Write to the editors with questions", "", "All rights reserved worldwide today"]
    texts, clean = {}, {}
    for i in range(40):
        first, second = _prose(rng), _prose(rng)
        texts[i], clean[i] = "\n".join([first, second, *footer]), f"{first}\n{second}\n"
        texts[100 + i], clean[100 + i] = f"{first} a\n\nRead more about this story\n\n{second} b", f"{first} a\n\n\n{second} b"
    shared = [_prose(rng, 12) for _ in range(12)]
    for i in range(40):
        lines = list(shared)
        lines[i % 12] = lines[i % 12].rsplit(" ", 1)[0] + f" {_prose(rng, 1)}"
        texts[200 + i] = clean[200 + i] = "\n".join(lines)
    out = drop_template_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == clean


def test_leading_fields_and_white_space(spark):
    """Ids with letters among the first words, tabs and indents don't hide a template. The ids are made up."""
    rng = random.Random(6)
    texts, clean = {}, {}
    for i in range(40):
        clean[i] = f"{_prose(rng)}\n{_prose(rng)}"
        session = "".join(rng.choice("abcdef") + str(rng.randint(0, 9)) for _ in range(3))
        notice = [f"Session {session} expired for you", "Home\tNews\tSports\tContact", " " * i + "Back to the  top"][i % 3]
        texts[i] = clean[i].replace("\n", f"\n{notice}\n")
    out = drop_template_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == clean


def test_short_lines(spark):
    """Lines of one or two words go if they recur often; a few recurrences may be prose."""
    rng = random.Random(7)
    texts, clean = {}, {}
    for i in range(120):
        clean[i] = f"{_prose(rng)}\n{_prose(rng)}"
        texts[i] = clean[i].replace("\n", "\n" + ["Advertisement", "Read more", f"Page {i}"][i % 3] + "\n")
    for i in range(200, 212):
        texts[i] = clean[i] = f"{_prose(rng)}\nWhy not?\n{_prose(rng)}"
    out = drop_template_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == clean


def test_documents(spark, sf001):
    rows = documents_without_boilerplate(spark, sf001).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 1000
    assert 0 < sum(r.n_dropped for r in rows) < 0.2 * sum(r.n_lines for r in rows)
