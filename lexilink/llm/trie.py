"""Near-duplicate groups of 64-bit SimHash fingerprints by a self-join of a binary trie.

Fingerprints are paths through a binary trie, one bit a level. Pairs of nodes
are traversed together from the root: each step goes on to the children of both
and adds the bit if it differs, and a pair that spends more than its budget is
dropped with everything below it. There are ``TURNS`` tries, each with another
block of bits at the top. By the pigeonhole principle two fingerprints within
the radius differ in few bits of some block, so the budget is small near the
root, where nodes are large.

Spark traverses the upper levels as tables of node pairs, until both nodes of a
pair together hold few enough fingerprints for one task, which goes through the
levels below. Equal fingerprints are one path, so copies cost nothing, and a
task gives out a spanning forest of its links instead of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexilink.llm.rows import map_rows
from lexilink.llm.words import split_words
from lexilink.operators.components import connected_components
from lexilink.session import cut_lineage, load_table

BITS, TURNS = 64, 3
BLOCK = BITS // TURNS
#: Levels that Spark goes down at a time, and most fingerprints under a pair of nodes that a task traverses.
STEP, TASK_PRINTS = 4, 1 << 16
#: Node pairs, and hashes of one text, that are held at once.
HELD_PAIRS, HELD_HASHES = 1 << 19, 1 << 16


def simhash(text: str | None, size: int = 4, seed: int = 42) -> int:
    """The fingerprint of a text, unsigned: a bit is set if more than half of the shingles' hashes have it.

    A text with fewer than ``size`` words is one shingle; one without words, or null, has fingerprint 0.
    """
    words = split_words(text, lower=True)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)[: max(1, len(words) - size + 1)]
    spans = list(zip(starts.tolist(), ends[min(size, len(words)) - 1 :].tolist()))
    votes = np.zeros(BITS, np.int64)
    for first in range(0, len(spans), HELD_HASHES):
        hashes = [xxh64_intdigest(joined[a:b], seed) for a, b in spans[first : first + HELD_HASHES]]
        votes += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(spans)).tobytes(), "big")


def _budget(level: int, radius: int) -> int:
    """Bits in which two nodes of a level may differ."""
    return radius // TURNS if level <= BLOCK else radius


def _turned(print_: np.ndarray, by: int) -> np.ndarray:
    """Fingerprints rotated to the left."""
    return (print_ << np.uint64(by)) | (print_ >> np.uint64(BITS - by)) if by else print_


def close_paths(x: np.ndarray, y: np.ndarray, level: int, apart: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in the sorted paths ``x`` and ``y`` of all pairs within the radius.

    The paths of each array agree above ``level``, where the two nodes differ in
    ``apart`` bits. If ``x`` is ``y``, each pair is found once.
    """
    open_pairs = [(level, np.array([[0], [len(x)], [0], [len(y)], [apart]]))]
    while open_pairs:
        level, pairs = open_pairs.pop()
        if pairs.shape[1] > HELD_PAIRS:
            half = pairs.shape[1] // 2
            open_pairs += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        x0, x1, y0, y1, apart = pairs
        single = (x1 - x0 == 1) & (y1 - y0 == 1)  # no more branches: compare what is left at once
        i, j = x0[single], y0[single]
        near = np.bitwise_count(x[i] ^ y[j]) <= radius
        if x is y:
            near &= i != j
        yield i[near], j[near]
        x0, x1, y0, y1, apart = pairs[:, ~single]
        if not len(x0):
            continue
        bit = np.uint64(BITS - 1 - level)
        one = np.uint64(1)
        x_mid, y_mid = (np.searchsorted(p, ((p[first] >> bit) | one) << bit) for p, first in ((x, x0), (y, y0)))
        children = []
        for x_bit, x_range in enumerate(((x0, x_mid), (x_mid, x1))):
            for y_bit, y_range in enumerate(((y0, y_mid), (y_mid, y1))):
                child = np.stack([*x_range, *y_range, apart + (x_bit ^ y_bit)])
                kept = (child[0] < child[1]) & (child[2] < child[3]) & (child[4] <= _budget(level + 1, radius))
                if x is y:
                    kept &= child[0] <= child[2]
                children.append(child[:, kept])
        open_pairs.append((level + 1, np.concatenate(children, 1)))


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after merging the groups of ``a`` and ``b``; a label is the place of a group's first member."""
    while (far := labels[a] != labels[b]).any():
        a, b = a[far], b[far]
        np.minimum.at(labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
        while (labels != (up := labels[labels])).any():
            labels = up
    return labels


def _node(level: int) -> Column:
    """The first bits of a path."""
    return F.shiftrightunsigned("path", BITS - level) if level else F.lit(0).cast("long")


def _node_pairs(paths: DataFrame, total: int, radius: int, held: int) -> Iterator[tuple[int, DataFrame]]:
    """Traverse the upper levels: (level, pairs of nodes that one task can hold), with turn, a, b and apart."""
    spark, level = paths.sparkSession, 0
    open_pairs = spark.createDataFrame([(t, 0, 0, 0, total, total) for t in range(TURNS)], "turn int, a long, b long, apart int, n_a long, n_b long")
    while True:
        small = F.col("n_a") + F.col("n_b") <= held if level < BITS else F.lit(True)
        yield level, open_pairs.filter(small).select("turn", "a", "b", "apart")
        large = open_pairs.filter(~small)
        if large.isEmpty():
            return
        nodes = cut_lineage(paths.groupBy("turn", _node(level).alias("up"), _node(level + STEP).alias("node")).agg(F.count(F.lit(1)).alias("n")))
        level += STEP
        for side in "ab":
            below = nodes.select("turn", F.col("up").alias(side), F.col("node").alias(f"next_{side}"), F.col("n").alias(f"next_n_{side}"))
            large = large.join(below, ["turn", side])
        apart = F.col("apart") + F.bit_count(F.col("next_a").bitwiseXOR(F.col("next_b")).bitwiseAND(F.lit((1 << STEP) - 1)))
        large = large.filter("a != b or next_a <= next_b").select(
            "turn", F.col("next_a").alias("a"), F.col("next_b").alias("b"), apart.cast("int").alias("apart"),
            F.col("next_n_a").alias("n_a"), F.col("next_n_b").alias("n_b"),
        )
        open_pairs = cut_lineage(large.filter(F.col("apart") <= _budget(level, radius)))


def near_prints(prints: DataFrame, radius: int = 4, held: int = TASK_PRINTS) -> DataFrame:
    """Links that connect all distinct fingerprints (``print``, long) within ``radius`` bits of each other.

    Returns pairs (a, b) of fingerprints, at least enough to reach everything that
    all links reach. Nulls are left out.
    """
    distinct = cut_lineage(prints.select("print").filter("print is not null").distinct())
    turned = [F.when(F.lit(t == 0), F.col("print")).otherwise(
        F.shiftleft("print", t * BLOCK).bitwiseOR(F.shiftrightunsigned("print", BITS - t * BLOCK))) for t in range(TURNS)]
    paths = distinct.select(F.posexplode(F.array(*turned)).alias("turn", "path"))

    def traverse(level: int):
        def links(key: tuple, table: pa.Table) -> pa.Table:
            turn, a, b, apart = (k.as_py() for k in key)
            sides = {}
            for node, own in zip(table.column("node"), table.column("paths")):
                sides[node.as_py()] = np.sort(own.values.to_numpy().view(np.uint64))
            x, y = sides[a], sides[b]
            both = x if a == b else np.concatenate([x, y])
            labels = np.arange(len(both))
            for i, j in close_paths(x, y, level, apart, radius):
                labels = _joined(labels, i, j if a == b else j + len(x))
            linked = np.flatnonzero(labels != np.arange(len(both)))
            ends = (_turned(both[at], (BITS - turn * BLOCK) % BITS).view(np.int64) for at in (linked, labels[linked]))
            return pa.table(dict(zip("ab", ends)))

        return links

    found = []
    for level, pairs in _node_pairs(paths, distinct.count(), radius, held):
        asked = pairs.withColumn("node", F.explode(F.array_distinct(F.array("a", "b"))))
        held_nodes = asked.select("turn", "node").distinct()
        nodes = paths.withColumn("node", _node(level)).join(held_nodes, ["turn", "node"], "left_semi")
        nodes = nodes.groupBy("turn", "node").agg(F.collect_list("path").alias("paths"))
        groups = asked.join(nodes, ["turn", "node"]).groupBy("turn", "a", "b", "apart")
        found.append(cut_lineage(groups.applyInArrow(traverse(level), "a long, b long")))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links.distinct()


def print_groups(documents: DataFrame, radius: int = 4, size: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``radius`` bits.

    Returns one row for each row of ``documents``: doc_id, fingerprint (16
    hexadecimal digits) and component_id, the smallest id of the group. Texts
    without words, null ones too, have fingerprint 0 and are grouped like any other. Repeated
    rows and ids stay and are linked by their texts only; a row without an id
    is grouped too, and component_id is null if no row of its group has one.
    Other columns are not read.
    """

    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            own = simhash(text, size)
            yield doc_id, own - (own >> 63 << 64)

    signed = map_rows(documents.select(F.col(id_col).cast("long"), F.col(text_col)), sign, "doc_id long, print long")
    signed = cut_lineage(signed)
    prints = signed.groupBy("print").agg(F.min("doc_id").alias("low"))
    linked = connected_components(near_prints(prints, radius)).withColumnsRenamed({"vertex": "print"})
    lows = linked.join(prints, "print").groupBy("component").agg(F.min("low").alias("group_low"))
    linked = linked.join(lows, "component").select("print", "group_low")
    classes = prints.join(linked, "print", "left").select("print", F.coalesce("group_low", "low").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return signed.join(classes, "print").select("doc_id", digits.alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 4 bits from one to the next."""
    return print_groups(load_table(spark, data_dir, "documents"))
