"""Token alignment against whole-text encodings by both libraries and a plain comparison of token ends."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexilink.llm.alignment import aligned_documents, alignment_report, shared_cuts
from lexilink.llm.rows import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def brute(rows):
    byte_level, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]

    def a_bytes(token):
        return bytes(ord(c) if ord(c) < 256 else other[ord(c) - 256] for c in token)

    def b_bytes(piece):
        return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()

    found = []
    for doc_id, text in rows:
        whole, a, b = f" {text}".encode(), [], []
        if text:
            encoded = byte_level.encode(f" {text}", add_special_tokens=False)
            a = list(zip(encoded.ids, map(a_bytes, encoded.tokens)))
            b = [(i, b_bytes(pieces.id_to_piece(i))) for i in pieces.encode(text)]
            if any(b"".join(t for _, t in side) != whole for side in (a, b)):
                a = b = []
        ends = [list(np.cumsum([len(t) for _, t in side])) for side in (a, b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, links, start = [], [], [0, 0]
        for cut in cuts:
            stop = [own.index(cut) + 1 for own in ends]
            groups.append("|".join(",".join(str(i) for i, _ in side[s:e]) for side, s, e in zip((a, b), start, stop)))
            links.append((a[stop[0] - 1][0], b[stop[1] - 1][0]))
            start = stop
        found.append((doc_id, len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(link for row in found for link in row[4])
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return sorted((
        (d, n_a, n_b, n, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
         sha256(groups.encode()).hexdigest() if groups else "")
        for d, n_a, n_b, n, links, groups in found
    ), key=str)


def test_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, aligned_documents(spark, sf0001).collect()), key=str) == brute(rows)


def test_odd_texts(spark):
    rng = random.Random(4)
    parts = [" ", "  ", "\n", "\t", "　", "\xa0", "a", "the", "Straße", "ﬁ", "é", "é", "漢字", "😀", "\x00", "<s>", "<0x41>", "<|endoftext|>",
             "1234", "=" * 9, " ", "don't", "﻿", "​"]
    texts = [None, "", " ", "   ", "a ", "a  ", "▁x", "<unk>", "x" * 30_000, "word " * 30_000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(800)]
    rows = [*enumerate(texts), (3, "again"), (3, "again"), (None, "no id")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, links long")
    assert sorted(map(tuple, alignment_report(df, *FILES).collect()), key=str) == brute(rows)
    assert alignment_report(df.limit(0), *FILES).count() == 0


def test_cuts_at_any_place():
    rng = np.random.default_rng(8)
    for size in (1, 2, 30, 3000):
        for share in (0.02, 0.5, 0.98):
            a, b = (np.append(np.flatnonzero(rng.random(size) < share), size) for _ in range(2))
            cuts = shared_cuts(a, b, np.array([len(a) - 1]), np.array([len(b) - 1]))
            assert a[cuts[0]].tolist() == b[cuts[1]].tolist() == sorted({*a.tolist()} & {*b.tolist()})
