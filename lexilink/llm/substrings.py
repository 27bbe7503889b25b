"""Removal of passages that occur more than once in a corpus, found by difference-cover anchors.

A window is a number of consecutive words of one document. Only anchors are
hashed at first: shorter runs that start at positions whose remainder modulo
``PERIOD`` lies in ``COVER``. Every difference of two remainders occurs in the
cover, so two equal windows always hold an equal anchor at the same distance
from their starts. Anchors that occur once are dropped; around the others the
match is extended by hashing the full windows that hold them.

Hashes are dealt out to groups of bounded size. Hashes that a task meets more
than once are settled there and sent on a single time, so a passage found in a
third of all documents is no larger for its group than any other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.llm.identity import with_key
from lexilink.llm.rows import map_rows
from lexilink.llm.words import run_hashes, split_words, word_hashes
from lexilink.session import load_table

WINDOW = 35
#: A difference cover modulo 21: each remainder is a difference of two of its members.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
#: Hashes that a task collects before it sends them on, and most hashes of a group on average.
HELD_HASHES, GROUP_HASHES, LEAST_GROUPS = 1_000_000, 4_000_000, 32
WORD = re.compile(r"[^ \t-\r]+")
SENT = "group int, hashes binary, doc_ids binary, counts binary, positions binary"
FOUND = "doc_id long, positions binary"


def _by_document(doc_ids: np.ndarray, positions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of equal ids as (ids, lengths)."""
    starts = np.flatnonzero(np.concatenate([[True], doc_ids[1:] != doc_ids[:-1]])) if len(doc_ids) else doc_ids
    return doc_ids[starts], np.diff(np.append(starts, len(doc_ids)))


def _by_group(values: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(group, kind="stable")
    return values[order], group[order]


def _packed(positions: np.ndarray) -> bytes:
    """Steps between positions, all first bytes before all second ones: mostly zeros, which shuffles compress."""
    return np.diff(positions.astype(np.uint32), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint32).ravel(), dtype=np.uint32)


def _sent(doc_ids: np.ndarray, positions: np.ndarray, hashes: np.ndarray, groups: int) -> Iterator[tuple]:
    """Rows for the groups: hashes met once with their places; of the others one hash without a place, and their places."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    last = np.append(first[1:], True)
    single = np.zeros(len(hashes), bool)
    single[order[first & last]] = True
    witnesses = ordered[first & ~last]
    own, known = np.flatnonzero(single), np.flatnonzero(~single)
    own, own_group = _by_group(own, (hashes[own] % np.uint64(groups)).astype(np.int64))
    witnesses, witness_group = _by_group(witnesses, (witnesses % np.uint64(groups)).astype(np.int64))
    known, known_group = _by_group(known, known % groups)
    present = np.unique(np.concatenate([own_group, witness_group, known_group]))
    parts = [zip(*(np.searchsorted(g, present, side).tolist() for side in ("left", "right"))) for g in (own_group, witness_group, known_group)]
    for group, own_part, witness_part, known_part in zip(present.tolist(), *parts):
        part, extra, settled = own[slice(*own_part)], witnesses[slice(*witness_part)], known[slice(*known_part)]
        for places, asked in ((part, np.concatenate([hashes[part], extra]).tobytes()), (settled, b"")):
            if asked or len(places):
                ids, counts = _by_document(doc_ids[places], positions[places])
                yield group, asked, ids.tobytes(), counts.astype(np.uint32).tobytes(), _packed(positions[places])


def _repeated(key: tuple, table: pa.Table) -> pa.Table:
    """Places of one group's hashes that occur at least twice, or that were settled before."""
    hashes, ids, places, asked = [], [], [], []
    for row in table.to_pylist():
        own = _unpacked(row["positions"])
        documents = np.repeat(np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["counts"], np.uint32))
        found = np.frombuffer(row["hashes"], np.uint64)
        hashes.append(found)
        ids.append(documents)
        places.append(own)
        asked.append(np.arange(len(own)) + sum(map(len, hashes[:-1])) if len(found) else np.full(len(own), -1))
    hashes, ids, places, asked = map(np.concatenate, (hashes, ids, places, asked))
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    kept = asked < 0
    kept[~kept] = np.isin(hashes[asked[~kept]], twice)
    ids, places = ids[kept], places[kept]
    order = np.argsort(ids, kind="stable")
    documents, counts = _by_document(ids[order], places[order])
    ends = np.cumsum(counts)
    packed = [places[order[end - n : end]].tobytes() for end, n in zip(ends, counts)]
    return pa.table({"doc_id": pa.array(documents, pa.int64()), "positions": pa.array(packed, pa.binary())})


def _repeats(df: DataFrame, hashed: Callable[[tuple], tuple[int, np.ndarray, np.ndarray]], groups: int) -> DataFrame:
    """For each document the positions whose hash occurs anywhere else; ``hashed`` gives id, positions and hashes of a row."""

    def send(rows: Iterable[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for row in rows:
            doc_id, positions, hashes = hashed(row)
            held.append((np.full(len(positions), doc_id, np.int64), positions.astype(np.uint32), hashes))
            size += len(positions)
            if size >= HELD_HASHES:
                yield from _sent(*map(np.concatenate, zip(*held)), groups)
                held, size = [], 0
        if size:
            yield from _sent(*map(np.concatenate, zip(*held)), groups)

    found = map_rows(df, send, SENT).groupBy("group").applyInArrow(_repeated, FOUND)
    return found.groupBy("doc_id").agg(F.collect_list("positions").alias("positions"))


def _marked(positions: list[bytes] | None, n: int) -> np.ndarray:
    marks = np.zeros(n, bool)
    for packed in positions or []:
        marks[np.frombuffer(packed, np.uint32)] = True
    return marks


def _near(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """True at p if a mark lies between p - before and p + after."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    at = np.arange(len(marks))
    return sums[np.minimum(at + after + 1, len(marks))] > sums[np.maximum(at - before, 0)]


def remove_repeats(documents: DataFrame, window: int = WINDOW, keep: tuple[str, ...] = (), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a window found anywhere else, in the same document or another.

    Words are runs of anything but ASCII white space and are compared as they
    are. Windows are judged on the input. Returns doc_id, text (a null stays
    null), n_words and n_removed; the white space before a cut stays. Documents
    with fewer words than a window are unchanged. The id must be unique and not
    null. Columns named in ``keep`` come along, others are not read.
    """
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"a window needs at least {PERIOD} words")
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *keep)
    characters = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    groups = max(LEAST_GROUPS, characters // 6 // GROUP_HASHES)
    cover = np.isin(np.arange(PERIOD), COVER)

    def anchors(row: tuple) -> tuple[int, np.ndarray, np.ndarray]:
        hashes = run_hashes(word_hashes(split_words(row[1])), anchor)
        positions = np.flatnonzero(np.resize(cover, len(hashes)))
        return row[0], positions, hashes[positions]

    def windows(row: tuple) -> tuple[int, np.ndarray, np.ndarray]:
        hashes = run_hashes(word_hashes(split_words(row[1])), window)
        marks = _near(_marked(row[-1], len(hashes) + PERIOD - 1), 0, PERIOD - 1)[: len(hashes)]
        positions = np.flatnonzero(marks)
        return row[0], positions, hashes[positions]

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, *others, positions in rows:
            n = len(split_words(text))
            removed = np.zeros(n, bool)
            if positions:
                removed = _near(_marked(positions, n), window - 1, 0)
                spans = [m.span() for m in WORD.finditer(text)]
                kept, start = [], 0
                for first, last in np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]))).reshape(-1, 2):
                    kept.append(text[start : spans[first][0]])
                    start = spans[last][0] if last < n else spans[-1][1]
                text = "".join([*kept, text[start:]])
            yield doc_id, text, n, int(removed.sum()), *others

    # Both joins read this one exchange of the texts, so neither may leave out columns, nor rows, as an inner join would.
    keyed = texts.repartition("doc_id")
    found = _repeats(texts.select("doc_id", "text"), anchors, groups)
    anchored = keyed.join(found, "doc_id", "left").withColumn("text", F.when(F.col("positions").isNotNull(), F.col("text")))
    repeats = _repeats(anchored, windows, groups)
    kinds = "".join(f", `{c.name}` {c.dataType.simpleString()}" for c in texts.schema[2:])
    return map_rows(keyed.join(repeats, "doc_id", "left"), cut, "doc_id long, text string, n_words long, n_removed long" + kinds)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of each document without its repeated 35-word passages.

    A repeated row counts once. Texts without an id, and further texts of one id, are documents of their own.
    """
    documents = with_key(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    left = remove_repeats(documents.withColumnRenamed("doc_id", "own_id"), keep=("own_id",), id_col="_key")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return left.select(F.col("own_id").alias("doc_id"), "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
