"""SimHash fingerprints of texts and a search for all fingerprints within a Hamming distance.

The terms of a text are its pairs of adjacent words. Each occurrence votes on
128 bits by the bits of the pair's hash; a bit is set if most votes were for
it. Votes are counted two to a number, 32 bits apart, so one aggregate serves
two bits. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexilink.session import cut_lineage

BITS = 128
LANES = (1 << 32) | 1
SPACE = "[ \\t-\\r]+"


def _terms(text: Column) -> Column:
    """A hash for every word and the one after it; an empty text has one empty term."""
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")), " ")
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def fingerprints(texts: DataFrame, key: str | list[str], text_col: str = "text") -> DataFrame:
    """Fingerprints of texts as two longs, ``high`` and ``low``, and in hexadecimal as ``fingerprint``.

    ``key`` names the columns that tell texts apart; rows with equal keys are
    taken together as one text. A null text counts as empty, and equal texts
    have equal fingerprints. Other columns are not read. Texts may have up to
    2**31 words.
    """
    keys = [key] if isinstance(key, str) else key
    terms = texts.select(*keys, F.explode(_terms(F.col(text_col))).alias("_a")).withColumn("_b", F.xxhash64("_a", F.lit(1)))
    votes = [
        F.sum(F.shiftrightunsigned(name, bit).bitwiseAND(F.lit(LANES))).alias(f"{name}{bit}")
        for name in ("_a", "_b") for bit in range(32)
    ]
    counted = terms.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *votes)

    def bits(name: str) -> Column:
        low = [(bit, F.col(f"{name}{bit}").bitwiseAND(F.lit((1 << 32) - 1))) for bit in range(32)]
        high = [(bit + 32, F.shiftrightunsigned(f"{name}{bit}", 32)) for bit in range(32)]
        set_bits = [F.when(2 * n > F.col("_n"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")) for bit, n in low + high]
        return reduce(Column.bitwiseOR, set_bits)

    found = counted.select(*keys, bits("_a").alias("high"), bits("_b").alias("low"))
    return found.withColumn("fingerprint", F.lower(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in ("high", "low")))))


def distance(high_a: Column, low_a: Column, high_b: Column, low_b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(high_a.bitwiseXOR(high_b)) + F.bit_count(low_a.bitwiseXOR(low_b))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of the fingerprints in struct columns ``a`` and ``b``."""
    return 1 - distance(F.col(f"{a}.high"), F.col(f"{a}.low"), F.col(f"{b}.high"), F.col(f"{b}.low")) / BITS


def within_distance(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 8) -> DataFrame:
    """All distinct stored fingerprints within ``radius`` bits of each distinct query fingerprint.

    Both tables have ``high`` and ``low``. The bits fall into ``blocks`` equal
    blocks. Two fingerprints within the radius agree in ``blocks - radius`` of
    them at least, so there is one table for every such choice of blocks, and
    fingerprints meet in it if all chosen blocks are equal. Returns high, low,
    found_high, found_low and distance; fingerprints are equal at distance 0.
    """
    if BITS % blocks or 64 % (BITS // blocks) or not 0 <= radius < blocks:
        raise ValueError("blocks must divide 64-bit halves evenly and exceed the radius")
    width = BITS // blocks
    halves = 64 // width
    part = [F.shiftrightunsigned("high" if i < halves else "low", i % halves * width).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1)) for i in range(blocks)]
    tables = [F.struct(F.lit(i).alias("i"), F.xxhash64(*(part[b] for b in chosen)).alias("k")) for i, chosen in enumerate(combinations(range(blocks), blocks - radius))]
    sides = [df.select("high", "low").distinct().withColumn("entry", F.explode(F.array(*tables))) for df in (queries, stored)]
    found = sides[1].select(F.col("high").alias("found_high"), F.col("low").alias("found_low"), "entry")
    apart = distance(F.col("high"), F.col("low"), F.col("found_high"), F.col("found_low"))
    return sides[0].join(found, "entry").drop("entry").withColumn("distance", apart).filter(F.col("distance") <= radius).distinct()


def fingerprint_report(texts: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they are.

    ``texts`` has doc_id, next_id, text and edited. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next,
    the likeness to the edited text and to the document next_id, null if there is
    none. Equal rows are one; of several texts of the next id one is compared. An id may be null.
    """
    # The facts travel with each text as part of its key, so that texts are read once.
    facts = [
        "doc_id", "next_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
    ]
    both = texts.select(*facts, F.posexplode(F.array("text", "edited")).alias("edited", "text"))
    known = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    # Stored, since it is joined twice: as each document's own and as the next one's.
    sides = cut_lineage(fingerprints(both, [*known, "edited"]).groupBy(*known).agg(*(
        F.any_value(F.when(F.col("edited") == i, F.struct("high", "low", "fingerprint")), True).alias(name)
        for i, name in enumerate(("own", "changed"))
    )))
    following = sides.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("following"))
    return sides.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.col("own.fingerprint").alias("fingerprint"),
        F.col("changed.fingerprint").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"),
    )
