"""Packed pieces hold every token once, side by side, in few sequences."""

from __future__ import annotations

import random
import zlib

import pytest
from tokenizers import Tokenizer

from lexilink.llm.packing import PackingPlan, pack, packed_documents, tokenized_pieces
from lexilink.llm.rows import tokenizer_file


def check_places(rows, capacity=2048):
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


def test_documents(spark, sf0001):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    expected = {}
    for d in documents:
        ids = [*library.encode(d.text or "", add_special_tokens=False).ids, 0]
        first, start, piece = len(ids) % 2048 or 2048, 0, 0
        for stop in range(first, len(ids) + 1, 2048):
            packed = b"".join(i.to_bytes(4, "little") for i in ids[start:stop])
            expected[d.doc_id, piece] = (start, stop - start, zlib.crc32(packed))
            start, piece = stop, piece + 1
    rows = packed_documents(spark, sf0001).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    assert len(rows) == len(expected)
    assert check_places(rows) <= -(-sum(r.length for r in rows) // 2048) + 1


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_each_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 3, 7, 64, 100])
    counts = {n: rng.randint(1, 40) for n in range(1, capacity + 1) if rng.random() < 0.4}
    plan = PackingPlan(counts, capacity)
    import numpy as np

    places = {}
    for length, count in counts.items():
        sequences, offsets = plan.find(np.full(count, length), np.arange(count))
        for s, o in zip(sequences.tolist(), offsets.tolist()):
            places.setdefault(s, []).append((o, length))
    assert set(places) == set(range(plan.sequences))
    for own in places.values():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0
        assert sum(own[-1]) <= capacity
    least = -(-sum(n * c for n, c in counts.items()) // capacity) if counts else 0
    assert least <= plan.sequences <= 1.5 * least + 1


def test_odd_rows(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [None, "", "a b", "a b", "word " * 5000, "x\xa0\n y   z <|endoftext|> q"]
    df = spark.createDataFrame([(i % 5, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    pieces = tokenized_pieces(df, path, end_id=0)
    library = Tokenizer.from_file(path)
    assert sum(r.length for r in pieces.collect()) == sum(len(library.encode(t or "").ids) + 1 for t in texts)
    assert check_places(pack(pieces).collect()) == 3
    assert pack(pieces.limit(0)).count() == 0
    with pytest.raises(ValueError):
        pack(pieces, capacity=100)
