"""BPE encoding and decoding with a deterministic automaton over tokens.

The automaton accepts exactly the correct tokenizations. Its states stand for
the token read last, and it starts with an arc from every base symbol to every
other. Each merge (u, v) -> w then adds one gadget: the arc u -> v is cut, a
new state w takes over the arcs that led into u and the arcs that left v.
Copied arcs are shared, not stored: a state remembers the state it copied and
the step at which it did, so the table grows by one entry for each merge.

A word is encoded by walking the automaton along its text. At most one path
spells a given prefix, so a position that turned out to be a dead end is never
visited again. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import re
import struct
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexilink.llm.rows import map_rows, tokenizer_file
from lexilink.session import load_table

#: Words whose encodings a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Words that agree in so many first characters share the path through them.
SHARED_START = 6
#: Remaining characters from which on the path depends on few enough cases to be remembered.
SHARED_END = 6
#: Stands for the word-end suffix, as part of a word's last symbol.
WORD_END = "\n"
PRINTABLE = re.compile(rb"[!-~]+").fullmatch


class TokenAutomaton:
    """Transition table compiled from an ordered merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str | None = None):
        self.ids = {}
        for token, number in vocabulary.items():
            ends = bool(suffix) and token.endswith(suffix)
            self.ids[token[: -len(suffix)] + WORD_END if ends else token] = number
        self.suffix = suffix
        self.size = max(vocabulary.values()) + 1
        #: Merge step that cut the arc from a state for a token, by state * size + token.
        self.cut: dict[int, int] = {}
        #: Of each token: the step that made it, whose incoming and whose outgoing arcs it copied.
        self.made, self.into, self.out_of = [-1] * self.size, [-1] * self.size, [-1] * self.size
        self.steps = 0
        self.reached = {i for t, i in self.ids.items() if len(t.removesuffix(WORD_END)) <= 1}
        for left, right in merges:
            self._add_gadget(vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.ids = {t: i for t, i in self.ids.items() if i in self.reached}
        # Length of the longest token with a given start of three characters.
        self.reach: dict[str, int] = {}
        for token in self.ids:
            self.reach[token[:3]] = max(self.reach.get(token[:3], 2), len(token))
        self.follows = lru_cache(1 << 18)(self._follows)
        self.finish = lru_cache(1 << 18)(self._finish)
        #: Paths through the first characters of words met so far.
        self.begun: dict[str, tuple[tuple[int, ...], tuple[int, ...]]] = {}

    def _add_gadget(self, left: int, right: int, merged: int) -> None:
        if not {left, right} <= self.reached or not self._follows(left, right):
            return  # earlier merges never leave these two side by side
        if merged in self.reached:
            raise ValueError(f"two merges make token {merged}")
        self.reached.add(merged)
        self.cut[left * self.size + right] = self.steps
        self.made[merged], self.into[merged], self.out_of[merged] = self.steps, left, right
        self.steps += 1

    def _follows(self, state: int, token: int) -> bool:
        """Whether the automaton has an arc from ``state`` for ``token``."""
        size, cut, made, into, out_of = self.size, self.cut, self.made, self.into, self.out_of
        before = self.steps  # arcs as they stood after this many merges
        while cut.get(state * size + token, before) >= before:
            made_state, made_token = made[state], made[token]
            if made_state > made_token:
                before, state = made_state, out_of[state]
            elif made_token > made_state:
                before, token = made_token + 1, into[token]
            elif made_state < 0:
                return True
            else:  # a new state's arcs were copied before its merge cut one
                before, state, token = made_state, out_of[state], into[token]
        return False

    def _finish(self, state: int, text: str) -> tuple[int, ...] | None:
        """The path from ``state`` through the last characters of a word, or None if there is none."""
        if not text:
            return ()
        for stop in range(len(text), 0, -1):
            token = self.ids.get(text[:stop])
            if token is not None and self.follows(state, token):
                rest = self.finish(token, text[stop:])
                if rest is not None:
                    return token, *rest
        return None

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word."""
        text = word + WORD_END if self.suffix else word
        length, ids, reach, follows = len(text), self.ids, self.reach, self.follows
        begin = text[:SHARED_START]
        path, ends = self.begun.get(begin, ((-1,), (0,)))
        path, ends, dead = list(path), list(ends), set()
        start = ends[-1]
        while start < length:
            if start and length - start <= SHARED_END:
                rest = self.finish(path[-1], text[start:])
                if rest is not None:
                    path += rest
                    break
                dead.add(ends.pop())
                path.pop()
                start = ends[-1]
                continue
            for stop in range(min(length, start + reach.get(text[start : start + 3], 2)), start, -1):
                token = ids.get(text[start:stop])
                if token is not None and stop not in dead and (start == 0 or follows(path[-1], token)):
                    path.append(token)
                    ends.append(stop)
                    break
            else:
                if start == 0:
                    raise ValueError(f"no tokenization of {word!r}")
                dead.add(ends.pop())
                path.pop()
            start = ends[-1]
        if length > SHARED_START and begin not in self.begun:
            known = bisect_right(ends, SHARED_START)
            self.begun[begin] = (tuple(path[:known]), tuple(ends[:known]))
        return path[1:]


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordCodec:
    """Encodes and decodes whole texts as the tokenizer described by a JSON file does.

    Normalization and pre-splitting follow the file; strings of special tokens
    become their ids. Texts are taken apart at ASCII white space, which no
    pre-split word crosses, and each such chunk is encoded once while it is
    remembered.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        bpe = model["model"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in bpe["merges"]]
        self.automaton = TokenAutomaton(bpe["vocab"], merges, bpe["end_of_word_suffix"])
        self.labels = {i: token for token, i in (bpe["vocab"] | self.special).items()}
        self.marks = {token.encode()[0] for token in self.special}
        self.ascii_words = ascii_splitter(model)
        self.known: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = pack(self.automaton.encode(word))
        return ids

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode chunks, all in one pass through the normalizer and splitter where they stay apart there."""
        text = b" ".join(chunks).decode()
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        if len(chunks) > 1 and (len(parts) > 1 or normal.count(" ") != len(chunks) - 1):
            for chunk in chunks:
                self._learn([chunk])
        elif len(parts) > 1:
            self.known[chunks[0]] = b"".join(
                self.special[p].to_bytes(4, "little") if p in self.special else self._words(p) for p in parts if p
            )
        elif len(chunks) == 1:
            self.known[chunks[0]] = self._words(text)
        else:
            ends = accumulate(len(part) + 1 for part in normal.split(" "))
            words = iter(self.splitter.pre_tokenize_str(normal))
            word, (start, _) = next(words, ("", (len(normal), 0)))
            for chunk, end in zip(chunks, ends):
                ids = b""
                while start < end and word:
                    ids += self._word(word)
                    word, (start, _) = next(words, ("", (len(normal), 0)))
                self.known[chunk] = ids

    def _words(self, text: str) -> bytes:
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        return b"".join(self._word(word) for word, _ in self.splitter.pre_tokenize_str(normal))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        chunks = text.encode().split()
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            self.words.clear()
            self.automaton.begun.clear()
        new = set(chunks).difference(known)
        if self.ascii_words:
            plain = [c for c in new if PRINTABLE(c) and not self.marks.intersection(c)]
            for chunk in plain:
                known[chunk] = b"".join(map(self._word, self.ascii_words(chunk.decode().lower())))
            new.difference_update(plain)
        if new:
            self._learn(list(new))
        return b"".join(map(known.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """Arc labels of the ids, separated by spaces; special tokens stay."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def ascii_splitter(model: dict) -> Callable[[str], list[str]] | None:
    """The file's split pattern as a plain one for ASCII words, if the file lower-cases and splits by a pattern.

    On ASCII text its other normalizations change nothing but white space.
    """
    steps = [n["type"] for n in (model["normalizer"] or {}).get("normalizers", [])]
    splits = [p for p in (model["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
    if steps != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or not splits[0]["invert"]:
        return None
    pattern = splits[0]["pattern"]["Regex"].replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9")
    return re.compile(pattern, re.ASCII).findall


@lru_cache(1)
def codec(path: str) -> WordCodec:
    """The codec of a file, compiled once in each Python worker."""
    return WordCodec(path)


def encode_decode(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    Returns the id column, ``token_ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``. A null text counts as empty: no ids and an empty
    decoded text. Repeated rows stay, other columns are not read. ``tokenizer``
    is a file that every executor can read.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        own = codec(tokenizer)
        for key, text in rows:
            ids = own.encode(text or "")
            yield key, ids, own.decode(ids)

    kind = documents.select(id_col).schema[0].dataType.simpleString()
    return map_rows(documents.select(id_col, text_col), work, f"`{id_col}` {kind}, token_ids binary, decoded string")


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of each document."""
    encoded = encode_decode(load_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
