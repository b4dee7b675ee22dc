"""Languages of held-out documents, and of texts without letters."""

from __future__ import annotations

import os

from lakeacl.llm import language_id, queries


def test_held_out_accuracy(spark, odd, sf001):
    for folder, least in ((odd, 0.97), (sf001, 0.99)):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).where("text is not null and lang is not null")
        rows = docs.select("doc_id", "lang").join(queries.document_languages(spark, folder), "doc_id").where("held_out").collect()
        assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= least * len(rows)
        assert all(0 < r.score <= 1 for r in rows)


def test_odd_rows(spark, monkeypatch):
    labelled = [(k, text, lang) for k in range(30) for text, lang in (("the quick brown fox", "en"), ("der schnelle braune Fuchs", "de"), ("Привет, мир", "ru"))]
    rows = [*labelled, (1, None, "en"), (2, "untold", None), (None, "Fuchs und Fox", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert model.languages == ["de", "en", "ru"]
    asked = [None, "", " 12, 13!", "Schnelle BRAUNE", "the fox", "мир", "the quick fox " * 100_000 + "braune"]
    new = spark.createDataFrame([(t, "kept", 1.0) for t in asked], "text string, lang string, score double")
    got = [(r.lang, r.language.lang, r.language.score) for r in language_id.identify(new, model).collect()]
    assert [g[1] for g in got] == ["und", "und", "und", "de", "en", "ru", "en"] and {g[0] for g in got} == {"kept"}
    assert [g[2] > 0.5 for g in got] == [False] * 3 + [True] * 4
    untrained = language_id.train(docs.limit(0))
    assert {r.language.lang for r in language_id.identify(new, untrained).collect()} == {"und"}
    assert language_id.identify(new.limit(0), model).isEmpty()
    # Read in short stretches, a long text keeps its language.
    whole = model.probabilities(asked)[0].argmax(axis=1)
    monkeypatch.setattr(language_id, "STRETCH", 1000)
    assert (model.probabilities(asked)[0].argmax(axis=1) == whole).all()
