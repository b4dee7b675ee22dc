"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before left, and its result is written as
Parquet before the next one reads it, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeacl.llm import decontamination, line_dedup, packing, simhash
from lakeacl.llm.queries import scored_toxicity, table
from lakeacl.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that score below 0.3."""
    scored = scored_toxicity(docs, table(spark, folder, "labels"))
    return scored.where("toxicity < 0.3").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated three-line passages, and drop the documents of which nothing is left."""
    cut = line_dedup.remove_repeated_lines(docs.withColumn("had_text", F.length("text") > 0))
    left = cut.where("not coalesce(had_text, false) or length(text) > 0").drop("had_text")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs, words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents left into training sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed pieces."""
    out, docs = new_run_dir(spark, "pipeline"), table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
