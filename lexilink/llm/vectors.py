"""Exact top-k search by inner product with pivot tables.

Vectors are searched in blocks. Each block has a number of pivots, and its
vectors lie in groups around them with known distances to all pivots. By the
triangle inequality every pivot gives a lower bound for the distance between a
query and the vectors of a group; the largest one bounds their inner products
from above. Each query first meets the group with the highest bound, and then
only groups whose bound reaches the k-th best product found. The products of a
group with all queries that need it are computed at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.operators.ranking import top_k_per_group
from lexilink.session import cut_lineage, load_table

BLOCK_VECTORS = 8192
PIVOTS = 24
#: Vectors of a group and queries taken at once, at most; their products are held in memory.
GROUP_VECTORS, QUERIES = 512, 1024
FOUND = "query_id long, vec_id long, score long"


class PivotTable:
    """Integer vectors in groups around pivots that lie far apart, with the distances of each group to all pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int = PIVOTS):
        self.ids, self.vectors = ids, vectors
        points = vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", points, points)
        nearest, home = np.full(len(ids), np.inf), np.zeros(len(ids), np.int64)
        chosen, distances = [], []
        for i in range(min(pivots, len(ids))):
            pivot = points[int(np.argmax(nearest)) if chosen else 0]
            chosen.append(pivot)
            distances.append(np.sqrt(np.square(points - pivot).sum(1)))
            home[distances[-1] < nearest] = i
            nearest = np.minimum(nearest, distances[-1])
        self.pivots, away = np.array(chosen), np.array(distances)
        around = np.lexsort((nearest, home))
        self.groups = [
            rows[start : start + GROUP_VECTORS]
            for rows in np.split(around, np.flatnonzero(np.diff(home[around])) + 1) for start in range(0, len(rows), GROUP_VECTORS)
        ]
        self.low, self.high = ([end(away[:, rows], axis=1) for rows in self.groups] for end in (np.min, np.max))
        self.squares = np.array([squares[rows].max() for rows in self.groups])

    def _bounds(self, points: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have with a vector of each group."""
        to_pivots = np.column_stack([np.sqrt(np.square(points - pivot).sum(1)) for pivot in self.pivots])
        bounds = []
        for low, high, longest in zip(self.low, self.high, self.squares):
            apart = np.maximum(low - to_pivots, to_pivots - high).max(1).clip(0)
            # Rounding never hides a candidate.
            bounds.append((squares + longest - np.square(apart)) / 2 + 1e-9 * (squares + longest) + 0.5)
        return np.column_stack(bounds)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, ids and products of each query's k best vectors other than itself, ties to smaller ids."""
        points = queries.astype(np.float64)
        squares = np.einsum("ij,ij->i", points, points)
        bounds = self._bounds(points, squares)
        # Doubles multiply faster, and are exact while all sums stay below 2**53.
        kind = np.float64 if squares.max() * self.squares.max() < 2.0**104 else np.int64
        none = kind(-(2**63))
        top = np.full((len(queries), k), none)  # the k best products so far, the least of them first
        found = []

        def visit(group: int, asked: np.ndarray) -> None:
            rows = self.groups[group]
            scores = queries[asked].astype(kind) @ self.vectors[rows].astype(kind).T
            at, row = np.nonzero(self.ids[rows] == query_ids[asked, None])
            own = (self.vectors[rows[row]] == queries[asked[at]]).all(1)
            scores[at[own], row[own]] = none
            at, row = np.nonzero((scores >= top[asked, :1]) & (scores > none))
            found.append((asked[at], rows[row], scores[at, row].astype(np.int64)))
            better = np.unique(at)
            held = np.concatenate([top[asked[better]], scores[better]], axis=1)
            top[asked[better]] = np.partition(held, -k, axis=1)[:, -k:]

        first = bounds.argmax(1)
        for group in range(len(self.groups)):
            visit(group, np.flatnonzero(first == group))
        for group in range(len(self.groups)):
            visit(group, np.flatnonzero((first != group) & (bounds[:, group] >= top[:, 0])))
        asked, rows, scores = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((self.ids[rows], -scores, asked))
        place = np.arange(len(order)) - np.searchsorted(asked[order], asked[order])
        order = order[place < k]
        return query_ids[asked[order]], self.ids[rows[order]], scores[order]


def scaled(vector: str | Column, factor: int = 64) -> Column:
    """floor(factor * x) of every component; null for vectors that are null or hold null or non-finite ones."""
    column = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(sound, F.transform(column, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def _array(column: pa.ListArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20, block: int = BLOCK_VECTORS) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); null and
    empty vectors take no part, and only vectors with as many components as the query
    are compared with it. Rows without an id take no part either. A query's own
    row is left out with its copies; another vector with the same id is a match like
    others. Repeated queries count once, and different ones with one id share a list. Returns
    query_id, rank (from 1), vec_id and score, ties to the smaller vec_id; a
    query with fewer candidates has fewer rows. Memory depends on ``block``:
    every block of queries meets every block of vectors in a group of its own.
    """
    sides = [df.filter((F.size("vector") > 0) & F.col("vec_id").isNotNull()).select("vec_id", "vector") for df in (queries, vectors)]
    blocks = [max(1, -(-df.count() // block)) for df in sides]
    keys = ["_size", "_query_block", "_vector_block"]
    dealt = []
    for own, df in enumerate(sides):
        place = F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        df = df.withColumn("_size", F.size("vector")).withColumn(keys[1 + own], place)
        dealt.append(df.withColumn(keys[2 - own], others))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if asked.num_rows and stored.num_rows:
            size = asked.column("_size")[0].as_py()
            table = PivotTable(stored.column("vec_id").to_numpy(), _array(stored.column("vector"), size))
            queries = np.column_stack([asked.column("vec_id").to_numpy(), _array(asked.column("vector"), size)])
            queries = np.unique(queries, axis=0)
            for start in range(0, len(queries), QUERIES):
                some = queries[start : start + QUERIES]
                found.append(table.best(some[:, 0], some[:, 1:], k))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = dealt[0].groupBy(*keys).cogroup(dealt[1].groupBy(*keys)).applyInArrow(search, FOUND)
    best = top_k_per_group(found, ["query_id"], k, F.desc("score"), "vec_id", name="rank")
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings of every embedding whose id is divisible by 20."""
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", scaled("embedding").alias("vector"))
    vectors = cut_lineage(vectors)
    return top_products(vectors.filter("vec_id % 20 = 0"), vectors)
