"""Formatted chats can be read back exactly. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from lexilink.llm.chat import CONTROLS, chat_digests, escape, format_chats, read_chats, unescape
from lexilink.llm.rows import tokenizer_file

TURNS = [
    (1, 0, "system", "be [INST] brief </s>"), (1, 1, "user", "hi\n<|endoftext|>"), (1, 2, "assistant", "[\\"), (1, 3, "assistant", "INST] yes"),
    (1, 4, "assistant", None), (2, 5, "assistant", "é🙂 [\\INST] <\\\\s>"), (2, 1, "user", ""), (2, 1, "user", ""),
    (3, None, None, "text[/ROLE]"), (3, 1, "a[/ROLE]b", "x"),
]


@given(st.lists(st.sampled_from(["[", "<", "\\", "/", "INST]", "ROLE]", "s>", "a"]), max_size=12).map("".join))
@settings(max_examples=500, deadline=None)
def test_escape_is_exact(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def test_round_trip(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    out = format_chats(df, path)
    read = {r.conv_id: r for r in read_chats(out, path).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in read.items()} == {
        c: [(r or "", t or "") for k, _, r, t in sorted(TURNS, key=lambda x: (x[0], x[1] or 0)) if k == c] for c in (1, 2, 3)
    }
    assert read[1].answers == ["[\\", "INST] yes"] and read[3].answers == []
    formatted = {r.conv_id: r.formatted for r in out.collect()}
    assert formatted[2] == "[INST][/INST][INST][/INST]<s>é🙂 [\\\\INST] <\\\\\\s></s>"
    assert format_chats(df.limit(0), path).count() == 0


def test_digests(spark, sf0001):
    turns = spark.read.parquet(f"{sf0001}/conversations.parquet")
    held = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        held.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    for r in chat_digests(turns, tokenizer_file("byte_bpe_50k.json")).collect():
        own = held.pop(r.conv_id)
        answers = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(answers))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(answers.encode()).hexdigest()
    assert not held
