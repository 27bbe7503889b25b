"""Ranked lexical search for many stated items at once, with the roles of items and documents reversed.

The items' terms form an inverted index that is sent to every task. Each
document's term counts are then streamed through it, which scores the document
for all items it shares a term with. A task keeps a heap of the best documents
of every item, and the heaps of all tasks are merged. Items are taken in blocks
of bounded size, so the index fits a task however many items there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from heapq import heappush, heappushpop
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.llm.rows import map_rows
from lexilink.operators.ranking import top_k_per_group
from lexilink.session import cut_lineage, load_table

#: Characters of the items in one block on average, and index entries that a task looks up at once.
BLOCK_CHARS, HELD_ENTRIES = 4_000_000, 1 << 20
#: Groups of tasks whose heaps are merged before all are.
MERGED_FIRST = 64
#: ASCII letters and digits and all other characters belong to terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
FOUND = "item_id long, doc_id long, score long"


def term_list(text: str | None) -> list[bytes]:
    """All terms of a text in order."""
    return (text or "").encode().translate(TERM_BYTES).split()


class ItemIndex:
    """For every term the items that hold it and how often; rows that share an id are one item."""

    def __init__(self, items: Iterable[tuple[int, str | None]]):
        places: dict[int, int] = {}
        postings: dict[bytes, Counter] = {}
        for item_id, text in items:
            place = places.setdefault(item_id, len(places))
            for term in term_list(text):
                postings.setdefault(term, Counter())[place] += 1
        self.item_ids = list(places)
        self.terms = {term: i for i, term in enumerate(postings)}
        self.sizes = np.array([len(held) for held in postings.values()], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.places = np.array([p for held in postings.values() for p in held], np.int64)
        self.repeats = np.array([n for held in postings.values() for n in held.values()], np.int64)

    def scores(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
        """Scores of ``n_rows`` documents (rows) for all items (columns), from the value of each term in each document."""
        sizes = self.sizes[terms]
        entries = np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        found = np.zeros(n_rows * len(self.item_ids), np.int64)
        cells = np.repeat(rows * len(self.item_ids), sizes) + self.places[entries]
        np.add.at(found, cells, np.repeat(values, sizes) * self.repeats[entries])
        return found.reshape(n_rows, -1)


class BestDocuments:
    """A heap of the k best documents of every item; of equal scores the smaller id is better."""

    def __init__(self, n_items: int, k: int):
        self.k, self.heaps = k, [[] for _ in range(n_items)]
        self.least = np.ones(n_items, np.int64)  # score that a document needs to enter

    def add(self, doc_ids: list[int], scores: np.ndarray) -> None:
        rows, items = np.nonzero(scores >= self.least)
        for row, item, score in zip(rows.tolist(), items.tolist(), scores[rows, items].tolist()):
            heap, entry = self.heaps[item], (score, -doc_ids[row])
            if len(heap) < self.k:
                heappush(heap, entry)
            else:
                heappushpop(heap, entry)
            if len(heap) == self.k:
                self.least[item] = heap[0][0]


def _term_counts(documents: DataFrame, index: ItemIndex) -> DataFrame:
    """For each document its number of terms, and those in the index with their counts."""
    shared = documents.sparkSession.sparkContext.broadcast(index.terms)

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        known = shared.value
        for doc_id, text in rows:
            terms = term_list(text)
            held = Counter(map(known.get, terms))
            held.pop(None, None)
            yield doc_id, len(terms), list(held), list(held.values())

    return map_rows(documents, count, "doc_id long, n long, terms array<int>, counts array<long>")


def _block_matches(documents: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """The best documents for each item of an index, by task."""
    counted = cut_lineage(_term_counts(documents, index))
    n_docs, n_terms = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = np.zeros(len(index.terms), np.int64)
    for term, df in held.collect():  # no more rows than the index has terms
        weights[term] = floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
    shared = documents.sparkSession.sparkContext.broadcast((index, weights))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        best = BestDocuments(len(index.item_ids), k)
        step = max(1, HELD_ENTRIES // max(1, len(index.places)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                doc_ids, sizes, terms, counts = batch.slice(start, step).columns
                lengths = np.diff(terms.offsets.to_numpy())
                terms, counts = (c.flatten().to_numpy() for c in (terms, counts))
                # Python's integers, as the product may be large
                m = np.array([75 + 25 * n * n_docs // n_terms for n in sizes.to_pylist()], np.int64)
                values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(m, lengths)))
                rows = np.repeat(np.arange(len(lengths)), lengths)
                best.add(doc_ids.to_pylist(), index.scores(rows, terms, values, len(lengths)))
        found = [(i, -d, s) for i, heap in zip(index.item_ids, best.heaps) for s, d in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, ["item_id", "doc_id", "score"])

    return counted.filter("size(terms) > 0 and doc_id is not null").mapInArrow(search, FOUND)


def best_documents(items: DataFrame, documents: DataFrame, k: int = 20, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` highest-scoring documents for each item (item_id, text) among all documents (doc_id, text).

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
    A-Z in lower case. The score adds, for every term of the item, a weight for
    its rarity times a part that grows with its count in the document and
    shrinks with the document's length; all in integers. Returns item_id, rank
    (from 1), doc_id and score above 0, ties to the smaller doc_id.

    Items with equal ids are one item with the terms of all their different
    texts; items without an id are left out. Each row of ``documents`` is a document
    of its own, repeated rows too; one without an id counts in the statistics and is
    never returned. Null texts have no terms. Other columns are not read.
    """
    items = items.select(F.col("item_id").cast("long"), "text").filter("item_id is not null").distinct()
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    characters = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + characters // block_chars
    found = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found.append(_block_matches(documents, ItemIndex(own.collect()), k))
    order = F.desc("score"), F.col("doc_id").asc()
    found = reduce(DataFrame.unionByName, found).withColumn("part", F.spark_partition_id() % MERGED_FIRST)
    merged = top_k_per_group(found, ["item_id", "part"], k, *order, name="rank").drop("part", "rank")
    best = top_k_per_group(merged, ["item_id"], k, *order, name="rank")
    return best.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(load_table(spark, data_dir, "benchmark"), load_table(spark, data_dir, "documents"))
