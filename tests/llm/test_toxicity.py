"""The classifier on documents that training never saw."""

from __future__ import annotations

from lexilink.llm.toxicity import fit, score_documents, text_features, toxicity_scores, train, without_toxic


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [(r, labels[r.doc_id]) for r in toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    for predicted in ("predicted", "over_threshold"):
        hits = sum(r[predicted] and y for r, y in rows)
        # Some documents labelled toxic hold nothing that tells them apart.
        assert hits >= 0.88 * sum(y for _, y in rows), predicted
        assert hits >= 0.9 * sum(r[predicted] for r, _ in rows), predicted


def test_odd_texts(spark):
    # Invented insults stand for toxic words.
    rows = [(f"fine text {i} with words", "en", 0) for i in range(40)] + [(f"you grobnix {i} go", "en", 1) for i in range(40)]
    model = fit([(text_features(text), lang, label) for text, lang, label in rows])
    texts = [(1, None, None), (2, "", "en"), (3, "a Grobnix!", "en"), (4, "words " * 30000, "xx"), (4, "fine text", "en")]
    df = spark.createDataFrame([(*t, 1.0) for t in texts], "doc_id long, text string, lang string, score double")
    found = sorted(tuple(r) for r in score_documents(df, model).collect())
    assert [r[2] for r in found] == [False, False, True, False, False]
    assert sorted(r.doc_id for r in without_toxic(df, model).collect()) == [1, 2, 4, 4]
    assert score_documents(df.limit(0), fit([])).count() == 0


def test_learns_from_every_labelled_document(spark):
    """Ten toxic documents share each of 2,000 insults; all of these must be known to the model."""
    # Invented insults stand for toxic words.
    docs = spark.range(40000).selectExpr("id doc_id", "if(id % 2 = 0, 'fine words', concat(id div 20, 'blarf go')) text", "'en' lang", "int(id % 2) toxic")
    model = train(docs.drop("toxic"), docs.select("doc_id", "toxic"), piece_chars=100_000)
    known = sum(model.embeddings[text_features(f"{i}blarf")[0, 0]].any() for i in range(2000))
    assert known > 1900  # ten documents each, of which eight are learned from
    assert model.score("7blarf go") > 0.5 > model.score("fine words")


def test_thresholds_use_every_labelled_document(spark):
    """Each language has one toxic document; all must take part for every language to get a threshold of its own."""
    # Invented insults stand for toxic words.
    docs = spark.range(1200).selectExpr("id doc_id", "if(id % 2 = 0, 'fine words', 'blarf go') text", "concat('l', id div 2) lang", "int(id % 2) toxic")
    model = train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    learned = docs.filter("crc32(cast(string(doc_id) as binary)) % 5 != 0").groupBy("lang").count().filter("count = 2")
    assert set(model.thresholds) == {r.lang for r in learned.collect()}
