"""The token automaton against the library's own encoder."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import pytest
from tokenizers import Tokenizer

from lexilink.llm.bpe import TokenAutomaton, WordCodec, encode_decode, encoding_digests
from lexilink.llm.rows import tokenizer_file

# Texts made up for the test; the control strings are meant to be read as special tokens.
ODD = ["", " ", "a\x1cb  c d", "Σίσυφος ΟΔΟΣ İstanbul", "don't I'LL 12345 ½", "é ﬁ 漢字かな 🙂🙂", "x" * 3000,
       "hello<|endoftext|>World <|startoftext|>", "<|endof text|>", "aaa aaaa aaaaa", "!!!???!!!", "\t\n\r\x0b\x0c", "a̸ ≠"]


def merged(word, merges):
    """Plain BPE: always join the pair of the earliest merge, the leftmost first."""
    parts = list(word)
    while True:
        ranked = [(merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]
        if not ranked:
            return parts
        _, i = min(ranked)
        parts[i : i + 2] = ["".join(parts[i : i + 2])]


@pytest.mark.parametrize("seed", range(40))
def test_automaton_equals_merging_on_all_short_words(seed):
    rng, tokens, merges = random.Random(seed), ["a", "b"], []
    while len(merges) < 8:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens and merged("".join(pair), merges) == list(pair):
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {t: i for i, t in enumerate(tokens)}
    automaton = TokenAutomaton(vocabulary, merges)
    for word in ("".join(w) for n in range(1, 12) for w in product("ab", repeat=n)):
        parts = merged(word, merges)
        assert [tokens[i] for i in automaton.encode(word)] == parts, (word, merges)


def expected(text, library):
    ids = library.encode(text or "", add_special_tokens=False).ids
    packed = b"".join(i.to_bytes(4, "little") for i in ids)
    return len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_odd_texts():
    path = tokenizer_file("word_bpe_49k.json")
    own, library = WordCodec(path), Tokenizer.from_file(path)
    for text in ODD:
        ids = own.encode(text)
        assert ids == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids), text
        assert own.decode(ids) == library.decode([int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)], skip_special_tokens=False)


def test_digests_of_documents(spark, sf0001):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = encoding_digests(spark, sf0001).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows} == {k: expected(t, library) for k, t in texts.items()}


def test_nulls_repeats_and_other_columns(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "a b", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    out = encode_decode(df, tokenizer_file("word_bpe_49k.json")).collect()
    assert sorted((r.doc_id or 0, len(r.token_ids), r.decoded) for r in out) == [(0, 8, "a</w> b</w>"), (1, 0, ""), (1, 0, "")]
    assert encode_decode(df.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0
