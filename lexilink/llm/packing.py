"""Packing of tokenized documents into sequences of one capacity.

Only lengths decide where a piece goes, so the plan is made from the number of
pieces of each length, which is at most ``capacity`` numbers however large the
corpus is. Pieces longer than a third of the capacity fit at most twice into a
sequence: they are matched greedily, the longest with the longest that still
fits. Shorter ones then fill the gaps, longest first, each in the smallest gap
that holds it. Equal sequences are planned as one run, and every piece finds
its place from its number among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StructField, StructType

from lexilink.llm.rows import map_rows, tokenizer_file
from lexilink.llm.tokens import text_encoder
from lexilink.session import cut_lineage, load_table

CAPACITY = 2048


class PackingPlan:
    """Places for pieces of given lengths: counts[n] pieces have length n."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.left = dict(counts)
        self.taken = dict.fromkeys(counts, 0)
        #: By length: (first number, first sequence, offset, pieces side by side in a sequence).
        self.places: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in counts}
        #: Runs of sequences with equal free space, by that space.
        self.gaps: dict[int, list[tuple[int, int]]] = {}
        self.free: list[int] = []
        self._match_large()
        for length in sorted((n for n in self.left if 3 * n <= capacity), reverse=True):
            self._fill(length)

    def _open(self, gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in self.gaps:
                self.gaps[gap] = []
                insort(self.free, gap)
            self.gaps[gap].append((first, count))

    def _place(self, length: int, count: int, first: int, offset: int, abreast: int = 1) -> None:
        self.places[length].append((self.taken[length], first, offset, abreast))
        self.taken[length] += count
        self.left[length] -= count

    def _match_large(self) -> None:
        large = sorted(n for n in self.left if 3 * n > self.capacity)
        while large:
            length = large[-1]
            if not self.left[length]:
                large.pop()
                continue
            fits = [n for n in large if n + length <= self.capacity and self.left[n] > (n == length)]
            partner = fits[-1] if fits else 0
            count = self.left[length]
            if partner:
                count = count // 2 if partner == length else min(count, self.left[partner])
            first, self.sequences = self.sequences, self.sequences + count
            self._place(length, count, first, 0)
            if partner:
                self._place(partner, count, first, length)
            self._open(self.capacity - length - partner, first, count)

    def _fill(self, length: int) -> None:
        while left := self.left[length]:
            at = bisect_left(self.free, length)
            if at == len(self.free):
                count = -(-left // (self.capacity // length))
                self._open(self.capacity, self.sequences, count)
                self.sequences += count
                continue
            gap = self.free[at]
            first, count = self.gaps[gap].pop()
            if not self.gaps[gap]:
                del self.gaps[gap]
                self.free.pop(at)
            abreast = min(gap // length, left)
            full = min(count, left // abreast)
            self._place(length, full * abreast, first, self.capacity - gap, abreast)
            self._open(gap - abreast * length, first, full)
            self._open(gap, first + full, count - full)

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers among those of their length."""
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            runs = np.array(self.places[int(length)], np.int64)
            run = runs[np.searchsorted(runs[:, 0], numbers[own], "right") - 1]
            row, column = np.divmod(numbers[own] - run[:, 0], run[:, 3])
            sequence[own], offset[own] = run[:, 1] + row, run[:, 2] + column * length
        return sequence, offset


def tokenized_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and ``end_id``, cut where they exceed the capacity.

    Returns the id column, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``token_ids`` (little-endian unsigned 32-bit integers). All
    pieces but a document's first are full. A null or empty text gives one
    piece that holds ``end_id`` alone.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode, end = text_encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for key, text in rows:
            ids = encode(text or "") + end
            total = len(ids) // 4
            start, stop = 0, total % capacity or capacity
            for piece in range(-(-total // capacity)):
                yield key, piece, start, stop - start, ids[4 * start : 4 * stop]
                start, stop = stop, stop + capacity

    kind = documents.select(id_col).schema[0].dataType.simpleString()
    return map_rows(documents.select(id_col, text_col), work,
                    f"`{id_col}` {kind}, piece int, start long, length long, token_ids binary")


def widened(df: DataFrame, **columns: DataType) -> StructType:
    """The schema of ``df`` with more columns."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in columns.items())])


def _numbered(pieces: DataFrame) -> DataFrame:
    """Adds the task that read each piece and its number among that task's pieces of the same length."""
    schema = widened(pieces, _task=IntegerType(), _number=LongType())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            numbers = []
            for length in batch.column("length").to_pylist():
                numbers.append(seen.get(length, 0))
                seen[length] = numbers[-1] + 1
            columns = [*batch.columns, pa.array([task] * len(numbers), pa.int32()), pa.array(numbers, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return pieces.mapInArrow(number, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    The pieces of a sequence lie side by side from offset 0. Repeated rows are
    separate pieces; other columns are kept. An empty table stays empty.
    """
    stored = cut_lineage(_numbered(pieces))
    tally = stored.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_count"))
    counts = {r.length: r["n"] for r in tally.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    if any(not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = PackingPlan(counts, capacity)
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tally.select("length", "_task", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    schema = widened(pieces, sequence_id=LongType(), offset=LongType())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("_number").to_numpy() + batch.column("_before").to_numpy()
            found = plan.find(batch.column("length").to_numpy(), numbers)
            columns = [batch.column(n) for n in schema.names[:-2]] + [pa.array(x) for x in found]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return stored.join(offsets, ["length", "_task"]).mapInArrow(place, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens; id 0 ends a document."""
    return place_documents(load_table(spark, data_dir, "documents"))


def place_documents(documents: DataFrame) -> DataFrame:
    """The pieces of documents with a checksum of their ids and their places, without the ids."""
    pieces = tokenized_pieces(documents, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))
