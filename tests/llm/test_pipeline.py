"""All stages in a row on small tables."""

from __future__ import annotations

from corpus_pipeline import STAGES
from lexilink.session import cut_lineage


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").collect()
    toxic, clean = ({r.doc_id for r in labels if r.toxic == label} for label in (1, 0))
    kept = [docs]
    for _, stage in STAGES:
        kept.append(cut_lineage(stage(spark, kept[-1], sf001)))
    assert all(sorted(d.columns) == sorted(docs.columns) and d.dtypes == docs.dtypes for d in kept[1:-1])
    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in kept]
    assert len(toxic & ids[1]) < 0.2 * len(toxic) and len(clean - ids[1]) < 0.06 * len(clean)
    assert ids[1] == ids[2] > ids[3] == ids[4] == ids[5]
    assert kept[4].filter("n_chars != length(text)").count() == 0


def test_empty_and_odd_rows(spark, sf0001):
    rows = [(1, None, "en", None, None), (2, "", None, "a", 0), (3, "a b", "en", "a", 3), (4, "a b", "en", "a", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for part, left in ((docs, {1, 2, 3}), (docs.limit(0), set())):
        for _, stage in STAGES:
            part = cut_lineage(stage(spark, part, sf0001))
        assert {r.doc_id for r in part.collect()} == left


def test_repeated_rows_and_null_ids(spark, sf0001):
    """Repeated rows count once in every stage; rows without an id and other texts of an id are documents too."""
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (None, "c"), (2, "d"), (2, "e"), (3, "a")]
    rows = [(doc_id, texts[name], "en", "made up", len(texts[name])) for doc_id, name in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = sorted((str(doc_id), texts[name]) for doc_id, name in [(1, "a"), (None, "b"), (None, "c"), (2, "d"), (2, "e")])
    part = docs
    for name, stage in STAGES:
        part = cut_lineage(stage(spark, part, sf0001))
        if name in ("near_dedup", "substring_dedup"):
            assert sorted((str(r.doc_id), r.text) for r in part.collect()) == left
    assert sorted(str(r.doc_id) for r in part.collect()) == [doc_id for doc_id, _ in left]
    alone = dict(STAGES)["substring_dedup"](spark, docs.filter("doc_id is null or doc_id < 3"), sf0001)
    assert sorted((str(r.doc_id), r.text) for r in alone.collect()) == left


def test_columns_named_like_those_of_a_stage(spark, sf0001):
    names = ["n_lines", "dropped", "_id", "_copy", "_key", "n_words", "n_removed", "positions", "carried", "a b"]
    docs = spark.createDataFrame([(1, "a b", *names), (2, None, *names)], ", ".join(["doc_id long", "text string", *(f"`{n}` string" for n in names)]))
    for name, stage in STAGES[1:4]:
        kept = cut_lineage(stage(spark, docs, sf0001))
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect())), name
