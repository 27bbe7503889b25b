"""Near-duplicate groups by minwise signatures and a multi-index join.

A document's signature holds b bits of each of ``CHUNKS * VALUES`` minwise
hashes of its word shingles. Two signatures are split into the same chunks; by
the pigeonhole principle, if at most ``2 * CHUNKS - 1`` values differ, some
chunk has one error at most. Each chunk is therefore indexed once with every
value left out in turn, and all such pairs meet under an equal key. For two
sets of similarity 0.8, 8 of 40 values differ on average; the chance that
every chunk has two errors or more is below 1 in 40,000.

Sets that are equal are merged before the join, so exact copies cost nothing.
Under the keys of the first chunks all sets are compared with the smallest one;
what this links is merged, and the same is done with all keys. Under the keys
that still hold several groups are mostly unlike texts with a common passage.
If two sets are alike, they also share one of their rarest shingles, and the
shingles of a common passage aren't rare. Sets of these keys are therefore paired only
if they share such a shingle, belong to different groups and have signatures, cut to four bits
a value, near enough. Neither a large group of near copies nor a common passage
is ever expanded into all its pairs. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import comb
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.llm.rows import map_rows
from lexilink.llm.words import run_hashes, split_words, word_hashes
from lexilink.operators.components import connected_components
from lexilink.session import cut_lineage, load_table

CHUNKS, VALUES, BITS = 8, 5, 16
#: Chunks of the first round; it merges most of each large group before the other keys are looked at.
FIRST_CHUNKS = 2
#: Counters by which shingles are ordered from rare to common; shingles that share one count together.
COUNTERS = 1 << 20
#: Chance that whole signatures hide a pair at the least similarity.
MISSED = 1 / 100_000
_RNG = np.random.default_rng(20240229)
_FACTORS = _RNG.integers(1, 1 << 63, CHUNKS * VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 1 << 63, CHUNKS * VALUES, np.uint64)
_MIXERS = _RNG.integers(1, 1 << 63, (CHUNKS * VALUES, VALUES), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    words = word_hashes(split_words(text, lower=True))
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def index_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk of the signature one key for each value left out, and four bits of every value in three numbers."""
    least = np.full(CHUNKS * VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        least = np.minimum(least, (part[:, None] * _FACTORS + _SHIFTS).min(0))
    values = (least >> np.uint64(64 - 2 * BITS)) % np.uint64((1 << BITS) - 15)
    chunks = np.repeat(values.reshape(CHUNKS, VALUES), VALUES, 0)
    chunks[np.arange(CHUNKS * VALUES), np.tile(np.arange(VALUES), CHUNKS)] = 0
    keys = (chunks * _MIXERS).sum(1, dtype=np.uint64) + np.arange(CHUNKS * VALUES, dtype=np.uint64) * _FACTORS
    sketch = np.zeros(48, np.uint64)
    sketch[: len(values)] = values % np.uint64(16)
    sketch = (sketch.reshape(3, 16) << np.arange(0, 64, 4, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(31))).view(np.int64), sketch.view(np.int64)


def _values_apart(a: str, b: str) -> Column:
    """Number of signature values whose four bits differ."""
    counts = []
    for i in range(3):
        bits = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        bits = reduce(Column.bitwiseOR, (F.shiftrightunsigned(bits, n) for n in range(1, 4)), bits)
        counts.append(F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111))))
    return reduce(add, counts)


def most_apart(percent: int) -> int:
    """The number of differing values that sets of this similarity exceed with a chance below ``MISSED``."""
    n, p = CHUNKS * VALUES, (1 - percent / 100) * 15 / 16
    above, limit = 0.0, n
    while limit and above + comb(n, limit) * p**limit * (1 - p) ** (n - limit) < MISSED:
        above += comb(n, limit) * p**limit * (1 - p) ** (n - limit)
        limit -= 1
    return limit


def _signatures(texts: DataFrame, size: int) -> DataFrame:
    """Set size, two digests of the whole set and the index keys of every document."""

    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            own = shingle_set(text, size)
            mixed = own * (own | np.uint64(1))
            digests = [int(x.sum(dtype=np.uint64).view(np.int64)) for x in (own, mixed ^ (mixed >> np.uint64(32)))]
            yield doc_id, len(own), *digests, *(map(np.ndarray.tolist, index_keys(own)) if len(own) else (None, None))

    return map_rows(texts, sign, "doc_id long, n_shingles long, sum_a long, sum_b long, keys array<long>, sketch array<long>")


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id, key``: the rarest shingles of each set, enough for sets of the similarity to share one.

    Any order that is the same for all sets will do, so a table of fixed size is enough to count in.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for packed in batch.column("shingles"):
                total += np.bincount((np.frombuffer(packed.as_buffer(), np.uint64) % COUNTERS).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = sets.select("shingles").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(COUNTERS, np.int64)
    table[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(table)

    def choose(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, packed in rows:
            own = np.frombuffer(packed, np.uint64)
            order = np.lexsort((own, shared.value[(own % COUNTERS).astype(np.int64)]))
            yield doc_id, own[order[: len(own) * (100 - percent) // 100 + 1]].view(np.int64).tolist()

    return map_rows(sets, choose, "doc_id long, keys array<long>").select("doc_id", F.explode("keys").alias("key"))


def _with_groups(entries: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add the ``group`` of each set, its own id if nothing is linked with it yet."""
    if groups is None:
        return entries.withColumn("group", F.col("doc_id"))
    return entries.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id")).drop("component")


def _open_keys(grouped: DataFrame) -> DataFrame:
    """Keys whose sets are in several groups, with their smallest set, its group and the largest group."""
    sizes = grouped.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"))
    keys = sizes.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_groups"), F.min("low").alias("low"), F.min_by("group", "low").alias("low_group"),
        F.max_by("group", F.struct("n", "group")).alias("main"),
    )
    return keys.filter("n_groups > 1").drop("n_groups")


def _candidates(entries: DataFrame, groups: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups under a key whose sizes and signatures allow the similarity.

    Sets of a key's largest group meet only those of other groups, not each other.
    """
    grouped = _with_groups(entries, groups)
    rest = cut_lineage(grouped.join(_open_keys(grouped).select("key", "main"), "key"))
    sized = rest.join(signed.select("doc_id", F.col("n_shingles").alias("size"), "sketch"), "doc_id")
    one, other = (
        sized.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "group", "size", "sketch", "main"))) for side in "ab"
    )
    likely = (
        (F.col("group_a") != F.col("group_b"))
        & ((F.col("group_b") == F.col("main_b")) | (F.col("doc_id_a") < F.col("doc_id_b")))
        & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        & (_values_apart("sketch_a", "sketch_b") <= most_apart(percent))
    )
    pairs = one.filter("group_a != main_a").join(other, "key").filter(likely)
    return pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, packed_a, packed_b in rows:
            x, y = np.frombuffer(packed_a, np.uint64), np.frombuffer(packed_b, np.uint64)
            if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    yield a, b

    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b")
    return map_rows(joined, compare, "a long, b long")


def near_groups(documents: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a similarity of ``percent`` or more, and name their groups.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a
    shingle is ``size`` of them. Texts with fewer words are one shingle, null
    texts and texts without words are linked with nothing. Returns doc_id,
    n_shingles and component_id, the smallest id that a document is connected
    to by links. The id must be unique and not null; other columns are not read.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = cut_lineage(_signatures(texts, size))
    same = ["n_shingles", "sum_a", "sum_b"]
    filled = signed.filter("n_shingles > 0")
    first = filled.groupBy(*same).agg(F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("doc_id"))
    entries = first.select("doc_id", F.posexplode("keys").alias("place", "key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low")).filter("n > 1")
    entries = cut_lineage(entries.join(shared.select("key"), "key"))
    members = entries.select("doc_id").distinct()

    def collect(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, shingle_set(text, size).tobytes()

    sets = cut_lineage(map_rows(texts.join(members, "doc_id", "left_semi"), collect, "doc_id long, shingles binary"))
    groups = links = None  # of the sets linked so far
    for places in (FIRST_CHUNKS * VALUES, CHUNKS * VALUES, None):
        if places:
            grouped = _with_groups(entries.filter(F.col("place") < places), groups)
            found = grouped.join(_open_keys(grouped), "key").filter("group != low_group")
            found = found.select(F.col("low").alias("a"), F.col("doc_id").alias("b"))
        else:
            grouped = _with_groups(entries, groups)
            unsettled = grouped.join(_open_keys(grouped).select("key"), "key", "left_semi").select("doc_id").distinct()
            rarest = _rarest(cut_lineage(sets.join(unsettled, "doc_id", "left_semi")), percent)
            found = _candidates(rarest, groups, signed, percent)
        new = _confirmed(found.distinct(), sets, percent)
        links = cut_lineage(new if links is None else links.unionByName(new))
        groups = connected_components(links).withColumnRenamed("vertex", "doc_id")
    classes = first.select(*same, F.col("doc_id").alias("low"))
    classes = classes.join(groups.withColumnRenamed("doc_id", "low"), "low", "left")
    classes = classes.select(*same, F.coalesce("component", "low").alias("low"))
    named = signed.select("doc_id", *same).join(classes, same, "left")
    return named.select("doc_id", "n_shingles", F.coalesce("low", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their two-word shingles; the first of each is kept."""
    groups = near_groups(load_table(spark, data_dir, "documents"), size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
