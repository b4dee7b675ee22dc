"""Structured Streaming jobs over the worker and queue event log.

Both jobs read the events as a file stream, drop events delivered twice with streaming
deduplication on ``event_id`` (kept in the checkpointed state, so a restart never counts
an event again), and write each micro-batch into a folder named by its batch id. Writing
with overwrite to that folder makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeacl.operators import ledger as L
from lakeacl.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, source: str, name: str = "txn_events",
                 max_files: int | None = None) -> DataFrame:
    """File stream of one table; ``source`` is a folder of Parquet files or a glob."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def table_glob(folder: str, name: str) -> str:
    """Glob matching a table stored as one Parquet file or as a folder of part files."""
    return f"{folder.rstrip('/')}/{name}.parquet{{,/*.parquet}}"


def _start(df: DataFrame, state_dir: str, out: str, mode: str, process=None, once: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        if process is not None:
            process(batch, batch_id)
        else:
            batch.write.mode("overwrite").parquet(f"{state_dir}/{out}/batch_id={batch_id}")

    w = (df.writeStream.outputMode(mode).foreachBatch(write)
         .option("checkpointLocation", f"{state_dir}/checkpoint"))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()


def start_lifecycle(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None,
                    once: bool = True) -> StreamingQuery:
    """Per-transaction event summaries kept as streaming aggregation state.

    The summary is the same set of order-independent aggregates the batch fold uses, so
    the state after any micro-batch split equals the batch summary of the events so far,
    including events stored after events with a higher id.
    """
    events = L.dedupe_events(table_stream(spark, source, max_files=max_files))
    summary = events.where(F.col("kind").isin(*L.KINDS)).groupBy("txn_id").agg(*L.event_summary_aggs())
    return _start(summary, state_dir, "updates", "update", once=once)


def lifecycle_state(spark: SparkSession, ledger: DataFrame, state_dir: str) -> DataFrame:
    """Current state of every ledger transaction from the newest summary of each one."""
    updates = spark.read.parquet(f"{state_dir}/updates")
    cols = [c for c in updates.columns if c not in ("txn_id", "batch_id")]
    latest = (updates.groupBy("txn_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("s"))
              .select("txn_id", "s.*"))
    return L.finalize(ledger, latest)


def start_dead_letters(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None,
                       once: bool = True) -> StreamingQuery:
    """Dead-letter ids per micro-batch; messages without an integer id go to quarantine."""
    letters = L.dedupe_events(table_stream(spark, source, max_files=max_files)
                              .where(F.col("kind") == "dead_letter"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        L.dead_letter_ids(batch).write.mode("overwrite").parquet(f"{state_dir}/ids/batch_id={batch_id}")
        bad = batch.join(L.dead_letter_ids(batch), "event_id", "left_anti")
        bad.write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    return _start(letters, state_dir, "ids", "append", process=process, once=once)


def dead_letter_state(spark: SparkSession, ledger: DataFrame, state_dir: str, requeue: bool = False) -> DataFrame:
    ids = spark.read.schema("event_id BIGINT, txn_id BIGINT, batch_id INT").parquet(f"{state_dir}/ids")
    return L.poison(ledger, ids.select("event_id", "txn_id"), requeue)
