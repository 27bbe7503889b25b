"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut a text into runs of bytes. A place where tokens of both end
is a shared cut, and the tokens between two neighbouring shared cuts are a
group. Cuts are found by divide and conquer: in every interval a common end near
the middle is looked up by bisection in the other tokenizer's ends, and both halves
are divided further; an interval without one is a group. The intervals of many
texts are divided together.

Two tokens that end together are linked, so the shorter one is the end of the
longer one. The number of different links is therefore at most the total length
of all tokens in both vocabularies, whatever the size of the corpus, and their
counts can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lexilink.llm.chat import token_bytes
from lexilink.llm.rows import map_rows, tokenizer_file
from lexilink.llm.tokens import text_encoder
from lexilink.session import cut_lineage, load_table

#: Tokens that a task aligns at once.
HELD_TOKENS = 1 << 16
SPACE = "▁"


class ByteTokens:
    """Tokens of a byte-level tokenizer file; strings of special tokens are plain text."""

    def __init__(self, path: str):
        self.encoder = text_encoder(path, True)
        known, own = token_bytes(path)
        self.bytes = known[:own]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encoder.encode(text), np.uint32)


class PieceTokens:
    """Tokens of a sentence-piece model that adds a space before a text."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:-1], 16)]) if self.library.is_byte(i) else b"" if self.library.is_control(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text that starts with a space, which the library puts back."""
        return np.array(self.library.encode(text[1:]), np.uint32)


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) with those of a sentence-piece model (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        self.sides = ByteTokens(byte_path), PieceTokens(piece_path)
        self.lengths = [np.array(list(map(len, side.bytes)), np.int64) for side in self.sides]
        a, b = (len(side.bytes) for side in self.sides)
        # Texts of all ids with what follows them: within and at the end of a group, first A, then B.
        self.shown = [f"{i}{sep}" for n, seps in ((a, ",|"), (b, ",;")) for sep in seps for i in range(n)]
        self.first_b = 2 * a

    def tokens(self, text: str | None) -> list[np.ndarray]:
        """Ids by both tokenizers of a space and the text; none if either can't give back its bytes."""
        spaced = f" {text}"
        if text and SPACE not in text:
            found = [side.encode(spaced) for side in self.sides]
            whole = spaced.encode()
            if all(b"".join(map(side.bytes.__getitem__, ids.tolist())) == whole for side, ids in zip(self.sides, found)):
                return found
        return [np.empty(0, np.uint32)] * 2

    def align(self, texts: list[list[np.ndarray]]) -> Iterator[tuple[str, np.ndarray]]:
        """For the tokens of each text its groups, as ids in order, and its links, as A's id times 2**32 plus B's."""
        ids = [np.concatenate([t[side] for t in texts]).astype(np.int64) for side in (0, 1)]
        ends = [np.cumsum(lengths[own]) for lengths, own in zip(self.lengths, ids)]
        sizes = [np.array([len(t[side]) for t in texts]) for side in (0, 1)]
        filled = sizes[0] > 0
        last = [np.cumsum(own)[filled] - 1 for own in sizes]
        cuts = shared_cuts(*ends, *last)
        links = (ids[0][cuts[0]] << 32) | ids[1][cuts[1]]
        # In the output the B tokens of a group follow its A tokens.
        sides = []
        for side, others in ((0, np.append(0, cuts[1] + 1)), (1, np.append(cuts[0] + 1, len(ids[0])))):
            group = np.searchsorted(cuts[side], np.arange(len(ids[side])))
            closing = np.isin(np.arange(len(ids[side])), cuts[side], assume_unique=True)
            sides.append((np.arange(len(group)) + others[group], ids[side] + side * self.first_b + closing * len(self.lengths[side])))
        shown = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for places, codes in sides:
            shown[places] = codes
        group_ends = np.searchsorted(cuts[0], np.cumsum(sizes[0]))
        start = group_start = 0
        for size, group_end in zip((sizes[0] + sizes[1]).tolist(), group_ends.tolist()):
            yield "".join(map(self.shown.__getitem__, shown[start : start + size].tolist()))[:-1], links[group_start:group_end]
            start, group_start = start + size, group_end


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both sorted lists of token ends of all ends that they share.

    ``a_last`` and ``b_last`` are the places of the last tokens of every text, which end together.
    """
    found = [(a_last, b_last)]
    # Ends that may be cuts: from first up to but without last. Each interval asks outwards from its middle.
    first, last = np.append(0, a_last[:-1] + 1)[: len(a_last)], a_last
    while len(first):
        middle, step, halves = (first + last) // 2, 0, []
        while True:
            inside = (middle - step >= first) | (middle + step < last)
            first, last, middle = first[inside], last[inside], middle[inside]
            if not len(first):
                break
            cut = np.full(len(first), -1)
            for asked in (middle - step, middle + step) if step else (middle,):
                open_ = np.flatnonzero((cut < 0) & (asked >= first) & (asked < last))
                end = a_ends[asked[open_]]
                at = np.searchsorted(b_ends, end)
                same = b_ends[at] == end
                cut[open_[same]] = asked[open_[same]]
                found.append((asked[open_[same]], at[same]))
            hit = cut >= 0
            halves += [(first[hit], cut[hit]), (cut[hit] + 1, last[hit])]
            first, last, middle, step = first[~hit], last[~hit], middle[~hit], step + 1
        first, last = (np.concatenate(c) for c in zip(*halves)) if halves else (first, last)
    a_cuts, b_cuts = (np.concatenate(c) for c in zip(*found))
    return np.sort(a_cuts), np.sort(b_cuts)


@lru_cache(1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of two files, loaded once in each Python worker."""
    return Aligner(byte_path, piece_path)


def align_texts(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every text (doc_id, text) by two tokenizer files.

    Returns for each row doc_id, n_a, n_b, ``groups`` (a digest of ids like
    ``a1,a2|b1;a3|b2,b3``) and ``links``, pairs of ids as one number. Texts that are
    null or empty, or that a tokenizer can't give back, have no tokens and an empty
    digest. Repeated rows and rows without an id stay; other columns are not read.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        own = aligner(byte_path, piece_path)

        def aligned(held: list[tuple]) -> Iterator[tuple]:
            for (doc_id, tokens), (groups, links) in zip(held, own.align([tokens for _, tokens in held])):
                digest = sha256(groups.encode()).hexdigest() if groups else ""
                yield doc_id, len(tokens[0]), len(tokens[1]), digest, links.tolist()

        held, size = [], 0
        for doc_id, text in rows:
            held.append((doc_id, own.tokens(text)))
            size += len(held[-1][1][0])
            if size >= HELD_TOKENS:
                yield from aligned(held)
                held, size = [], 0
        if held:
            yield from aligned(held)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_rows(texts, work, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def alignment_report(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Token groups and links of every text, with how common its links are in the whole corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that are the most
    frequent ones of their B token, ties included), count_sum (the corpus-wide counts of
    all links, added) and groups_sha256. See ``align_texts`` for odd rows.
    """
    aligned = cut_lineage(align_texts(documents, byte_path, piece_path))
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.orderBy("link").toArrow()  # bounded by the vocabularies
    links, counts = (counted.column(c).to_numpy() for c in ("link", "n"))
    b_ids = links & 0xFFFFFFFF
    highest = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b_ids, counts)
    shared = documents.sparkSession.sparkContext.broadcast((links, counts, counts == highest[b_ids]))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = shared.value
        for batch in batches:
            *facts, held = batch.columns
            bounds = held.offsets.to_numpy()
            at = np.searchsorted(links, held.flatten().to_numpy())
            bounds = bounds - bounds[0]
            sums = [np.append(0, np.cumsum(of[at]))[bounds] for of in (best, counts)]
            n_links, n_best, count_sum = (pa.array(np.diff(c).astype(np.int64)) for c in (bounds, *sums))
            doc_id, n_a, n_b, digest = facts
            columns = [doc_id, n_a, n_b, n_links, n_links, n_best, count_sum, digest]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(add, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment_report(load_table(spark, data_dir, "documents"), *files)
