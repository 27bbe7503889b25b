"""Cleans a corpus for language-model training and packs it into sequences.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns packed pieces. Stages are
written as Parquet in the shared checkpoint folder, so a lost executor costs
no more than the work of its stage.

Repeated rows and rows without an id may occur. A row without an id is a
document of its own, and so is each text of an id that has several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexilink.llm.identity import with_key
from lexilink.llm.lines import drop_template_lines
from lexilink.llm.near import near_groups
from lexilink.llm.packing import place_documents
from lexilink.llm.substrings import remove_repeats
from lexilink.llm.toxicity import train, without_toxic
from lexilink.session import cut_lineage, load_table


def _carried(docs: DataFrame) -> DataFrame:
    """Documents with all other columns in one, so that their names never clash with a stage's own."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others or [F.lit(0).alias("none")]).alias("carried"))


def _restored(cleaned: DataFrame, docs: DataFrame, counted: bool = True) -> DataFrame:
    """The columns of ``docs`` again; ``counted`` renews the character count for a new text."""
    return cleaned.select(*(
        F.length("text").cast("long").alias(c) if counted and c == "n_chars" else F.col(c if c in ("doc_id", "text") else f"carried.c{i}").alias(c)
        for i, c in enumerate(docs.columns)
    ))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a classifier trained on the labels rejects."""
    return without_toxic(docs, train(docs, load_table(spark, sf_dir, "labels")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines whose template recurs in many surroundings; every document stays."""
    return _restored(drop_template_lines(_carried(docs), ("carried",)), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares most of its five-word shingles."""
    keyed = with_key(_carried(docs))
    kept = near_groups(keyed, id_col="_key").filter("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return _restored(keyed.join(kept, "_key", "left_semi"), docs, counted=False)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 35 words or more that occur anywhere else; every document stays, a repeated row once."""
    keyed = with_key(_carried(docs)).select("text", F.struct("doc_id", "carried.*").alias("carried"), F.col("_key").alias("doc_id"))
    cleaned = remove_repeats(keyed, keep=("carried",))
    return _restored(cleaned.withColumn("doc_id", F.col("carried.doc_id")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places for the tokens of every document in sequences of 2048."""
    return place_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", drop_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
