"""Chat formatting at token level.

Every turn's text is encoded by itself and reserved ids, which lie beyond the
tokenizer's vocabulary, are put around it. They stand for control strings:

    [INST]text[/INST]             a turn of the user
    <s>text</s>                   a turn of the assistant
    [ROLE]name[/ROLE]text</s>     a turn of anyone else

A control string that occurs in a text or a role name gets a backslash after
its first character, and one more if it has some there already, so the
formatted text can be read back exactly. The loss mask covers the assistant's
texts and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexilink.llm.rows import map_rows
from lexilink.llm.tokens import text_encoder

CONTROLS = ["[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[/ROLE]"]
USER, USER_END, ANSWER, TEXT_END, ROLE, ROLE_END = range(len(CONTROLS))
_CONTROL = r"/?(?:INST|ROLE)\]|/?s>"
_PLAIN = re.compile(rf"([\[<])(\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"([\[<])\\(\\*)({_CONTROL})")


def escape(text: str) -> str:
    """The text without control strings."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


@lru_cache(1)
def token_bytes(path: str) -> tuple[list[bytes], int]:
    """Bytes of every id, reserved ones included, and the first reserved id."""
    library = Tokenizer.from_file(path)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # Byte-level vocabularies write the other bytes as the characters from 256 on.
    hidden = [b for b in range(256) if b not in shown]
    code = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    first = max(library.get_vocab().values()) + 1
    table = [b""] * first
    for token, number in library.get_vocab().items():
        table[number] = bytes(code[c] for c in token) if all(c in code for c in token) else token.encode()
    return table + [c.encode() for c in CONTROLS], first


def format_chats(turns: DataFrame, tokenizer: str) -> DataFrame:
    """One row per conversation: its formatted text, token ids and loss mask.

    ``turns`` has conv_id (long), turn, role and text; other columns are not
    read. Turns are ordered by ``turn``, nulls first and ties by role and token
    ids; repeated rows are turns of their own. A null role or text counts as
    empty. Returns conv_id, ``formatted``, ``token_ids`` (little-endian
    unsigned 32-bit integers) and ``loss_mask`` (one byte, 0 or 1, per id).
    """

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        own = text_encoder(tokenizer, plain_specials=True).encode
        for conv_id, turn, role, text in rows:
            yield conv_id, turn, role or "", own(escape(role or "")), own(escape(text or ""))

    def assemble(rows: Iterator[tuple]) -> Iterator[tuple]:
        table, first = token_bytes(tokenizer)
        control = [(first + i).to_bytes(4, "little") for i in range(len(CONTROLS))]
        for conv_id, segments in rows:
            parts, answers = [], []
            for s in segments:
                if s["role"] == "user":
                    parts += [control[USER], s["text_ids"], control[USER_END]]
                elif s["role"] == "assistant":
                    answers.append(len(parts) + 1)
                    parts += [control[ANSWER], s["text_ids"], control[TEXT_END]]
                else:
                    parts += [control[ROLE], s["role_ids"], control[ROLE_END], s["text_ids"], control[TEXT_END]]
            ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
            edges = np.zeros(ends[-1] + 1, np.int64)
            np.add.at(edges, ends[answers], 1)
            np.add.at(edges, ends[np.array(answers, int) + 1], -1)
            ids = b"".join(parts)
            text = b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode()
            yield conv_id, text, ids, np.cumsum(edges)[:-1].astype(np.uint8).tobytes()

    encoded = map_rows(turns.select("conv_id", F.col("turn").cast("long"), "role", "text"), encode,
                       "conv_id long, turn long, role string, role_ids binary, text_ids binary")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text_ids", "role_ids")))
    return map_rows(encoded.groupBy("conv_id").agg(ordered.alias("segments")), assemble,
                    "conv_id long, formatted string, token_ids binary, loss_mask binary")


def read_chats(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """The turns and the text under the loss mask, read back from formatted conversations.

    Returns conv_id, ``turns`` (array of role and text), ``answers`` (the
    unescaped text of each stretch under the mask) and ``formatted_chars``.
    """

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        table, first = token_bytes(tokenizer)

        def text(ids: np.ndarray) -> str:
            return unescape(b"".join(map(table.__getitem__, ids.tolist())).decode())

        for conv_id, packed, packed_mask, chars in rows:
            ids, mask = np.frombuffer(packed, "<u4"), np.frombuffer(packed_mask, np.uint8)
            turns, role = [], None
            marks = np.flatnonzero(ids >= first)
            for start, stop in zip(marks, marks[1:]):
                mark = ids[start] - first
                if mark == ROLE:
                    role = text(ids[start + 1 : stop])
                elif mark in (USER, ANSWER, ROLE_END):
                    name = {USER: "user", ANSWER: "assistant"}.get(int(mark), role)
                    turns.append({"role": name, "text": text(ids[start + 1 : stop])})
            edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
            yield conv_id, turns, [text(ids[a:b]) for a, b in zip(edges[::2], edges[1::2])], chars

    sized = formatted.select("conv_id", "token_ids", "loss_mask", F.length("formatted").cast("long"))
    return map_rows(sized, read, "conv_id long, turns array<struct<role string, text string>>, "
                                 "answers array<string>, formatted_chars long")


def chat_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of what can be read back from every formatted conversation, and its length in characters."""
    formatted = format_chats(turns, tokenizer)
    read = read_chats(formatted, tokenizer)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    answers = F.array_join("answers", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length(answers).cast("long").alias("loss_chars"),
        F.sha2(answers.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
