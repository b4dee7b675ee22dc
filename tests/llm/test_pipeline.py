"""The pipeline on the small tables: every stage keeps the documents' columns and clean documents."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark, data_root, tmp_path):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            assert {"doc_id", "text", "lang", "source", "n_chars"} == set(docs.columns)
            before = docs.count()
            stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}/{number}")
            docs = spark.read.parquet(f"{tmp_path}/{name}/{number}")
            assert docs.count() > 0.6 * before
        assert docs.agg({"length": "sum"}).first()[0] > 0
