"""The corpus operators applied to the tables of a folder, one Parquet dataset for each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeacl.llm import (decontamination, hamming_search, language_id, lexical_search, line_dedup, packing, phrases, repeats,
                         secret_scan, simhash, toxicity, warc_archive)
from lakeacl.session import new_run_dir

#: Labels of documents in this fold are never learned; predictions are judged on them.
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by fixed pattern, a digest of their spans, and all spans."""
    docs = table(spark, folder, "documents")
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.encode("base", "UTF-8"), 256).alias("base_sha256"),
                        "spans", "n_random")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later occurrences of repeated three-line windows."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units in it."""
    return decontamination.report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    pieces = packing.pack(table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that also start earlier."""
    return repeats.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a content-addressed WARC archive and list its records as read back."""
    archive = new_run_dir(spark, "warc")
    warc_archive.write_archive(table(spark, folder, "pages"), archive)
    return warc_archive.read_index(spark, archive)


def scored_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, learned outside the held-out fold."""
    learning = f"not ({HELD_OUT})"
    model = toxicity.train(docs.where(learning), labels.where(learning))
    return toxicity.score(docs, model)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out from learning."""
    scored = scored_toxicity(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return hamming_search.nearest(table(spark, folder, "embeddings"), every=100, k=10)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, word by word."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=20)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether its own label was held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(docs.select("doc_id", "text"), language_id.train(docs.where(f"not ({HELD_OUT})")))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
