"""Ledger operators: folding worker events into transaction state, dead letters, summaries.

Worker and queue events change a transaction's status, file count and resume token:
``dequeued`` sets 'De-queued' (unless 'Abort' or 'Aborted'), ``batch`` sets 'InProgress'
(unless 'Abort'), sums files and replaces the token, ``abort`` sets 'Abort', ``result``
sets 'Done', 'Warning', 'Aborted' or 'Error' ('Aborted' whenever the status was
'Abort'), ``dead_letter`` sets 'Poisoned'.

The fold is computed in closed form instead of replaying events one by one. Batch events,
which can run into the hundreds of thousands for one transaction, only matter through
their count, file sum, last id and last token: all partial aggregates. The status then
depends on the last event, the last non-dequeue event and, for results, whether the
abort/result/dead-letter event before them was an abort. Those events are few per
transaction, so only they are kept as a short sorted list. The same aggregates run as a
streaming aggregation, which makes the streaming state equal the batch result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeacl.functions.text import whole_json

KINDS = ["dequeued", "batch", "abort", "result", "dead_letter"]
MARKERS = ["abort", "result", "dead_letter"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """Events delivered twice share an event id; keep one of each."""
    return events.dropDuplicates(["event_id"])


def event_summary_aggs() -> list[Column]:
    """Per-transaction aggregates of its events; all order-independent."""
    k = F.col("kind")
    is_b = k == "batch"
    is_m = k.isin(*MARKERS)
    return [
        F.count(F.lit(1)).alias("n_events"),
        F.max("event_at").alias("last_event_at"),
        F.max_by(F.struct("kind", "result"), "event_id").alias("last"),
        F.max_by(F.when(k != "dequeued", F.struct("event_id", "kind", "result")),
                 F.when(k != "dequeued", F.col("event_id"))).alias("last_non_d"),
        F.max(F.when(is_b, F.col("event_id"))).alias("last_b_id"),
        F.max_by(F.when(is_b, F.col("token")), F.when(is_b, F.col("event_id"))).alias("last_b_token"),
        F.sum(F.when(is_b, F.coalesce("files", F.lit(0)))).alias("b_files"),
        F.collect_list(F.when(is_m, F.struct("event_id", "kind", "result"))).alias("markers"),
    ]


def summarize(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind").isin(*KINDS)).groupBy("txn_id").agg(*event_summary_aggs())


def _result_status(result: Column) -> Column:
    return (F.when(result.isNull(), "Warning").when(result > 0, "Done").when(result == 0, "Warning")
            .when(result == -4, "Aborted").otherwise("Error"))


def finalize(ledger: DataFrame, summary: DataFrame) -> DataFrame:
    """Current status, file count and token of every ledger transaction from its summary."""
    j = ledger.select("txn_id", F.col("trans_status").alias("s0"), F.col("acl_count").alias("c0"),
                      F.col("continuation_token").alias("t0")).join(summary, "txn_id", "left")
    s0_abort = F.coalesce(F.col("s0") == "Abort", F.lit(False))
    m = F.array_sort(F.coalesce("markers", F.array()))
    # Each marker with whether the status just before it was 'Abort'.
    marked = F.transform(m, lambda x, i: F.struct(
        x["event_id"].alias("event_id"), x["kind"].alias("kind"), x["result"].alias("result"),
        F.when(i == 0, s0_abort).otherwise(F.get(m, i - 1)["kind"] == "abort").alias("abort_before")))
    j = j.withColumn("mk", marked)
    last_m = F.get(F.col("mk"), F.size("mk") - 1)
    abort_now = F.when(F.size("mk") > 0, last_m["kind"] == "abort").otherwise(s0_abort)

    def after_result(x):
        return F.when(x["abort_before"], "Aborted").otherwise(_result_status(x["result"]))

    last_kind = F.col("last.kind")
    after_dequeue = (F.when(abort_now, "Abort")
                     .when(F.size("mk") == 0,
                           F.when((F.col("s0") == "Aborted") & F.col("last_b_id").isNull(), "Aborted")
                           .otherwise("De-queued"))
                     .when((last_m["kind"] == "result") & (after_result(last_m) == "Aborted")
                           & ~F.coalesce(F.col("last_b_id") > last_m["event_id"], F.lit(False)), "Aborted")
                     .otherwise("De-queued"))
    status = (F.when(F.col("n_events").isNull(), F.col("s0"))
              .when(last_kind == "abort", "Abort")
              .when(last_kind == "dead_letter", "Poisoned")
              .when(last_kind == "result", after_result(last_m))
              .when(last_kind == "batch", F.when(abort_now, "Abort").otherwise("InProgress"))
              .otherwise(after_dequeue))
    setters = F.filter("mk", lambda x: (x["kind"] == "result") & ~x["abort_before"] & x["result"].isNotNull()
                       & (x["result"] >= 0) & (x["event_id"] > F.coalesce(F.col("last_b_id"), F.lit(-1))))
    count = (F.when(F.size(setters) > 0, F.get(setters, F.size(setters) - 1)["result"])
             .when(F.col("last_b_id").isNotNull(), F.col("b_files"))
             .otherwise(F.col("c0")))
    token = F.when(F.col("last_b_id").isNotNull(), F.col("last_b_token")).otherwise(F.col("t0"))
    return j.select("txn_id", status.alias("trans_status"), count.cast("bigint").alias("acl_count"),
                    token.alias("continuation_token"), F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
                    "last_event_at")


def lifecycle(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Each ledger transaction's status, file count and token after its events."""
    e = dedupe_events(events).join(ledger.select("txn_id"), "txn_id", "left_semi")
    return finalize(ledger, summarize(e))


RECOVERED = "Recovered from poison queue. Awaiting retry..."


def dead_letter_ids(events: DataFrame) -> DataFrame:
    """(event_id, txn_id) of dead-letter messages that are a JSON object with an integer id; others are dropped."""
    letters = events.where(F.col("kind") == "dead_letter")
    return letters.select("event_id", whole_json("message", "id BIGINT")["id"].alias("txn_id")).where(F.col("txn_id").isNotNull())


def poison(ledger: DataFrame, ids: DataFrame, requeue: bool = False) -> DataFrame:
    """Ledger rows named by dead letters, marked poisoned (or pending again) with a reason."""
    counts = ids.groupBy("txn_id").agg(F.count_distinct("event_id").alias("messages"))
    return (ledger.join(counts, "txn_id")
            .select("txn_id", F.lit("Pending" if requeue else "Poisoned").alias("trans_status"),
                    F.concat(F.coalesce("trans_reason", F.lit("")), F.lit(RECOVERED)).alias("trans_reason"),
                    "continuation_token", "messages"))


def dead_letter_reprocess(ledger: DataFrame, events: DataFrame, requeue: bool = False) -> DataFrame:
    return poison(ledger, dead_letter_ids(dedupe_events(events)), requeue)


def status_summary(ledger: DataFrame) -> DataFrame:
    """Per sync run and status: rows, policies, files and entry and update times."""
    return ledger.groupBy("run_id", "trans_status").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count_distinct("repository_name", "policy_id").alias("policies"),
        F.coalesce(F.sum("acl_count"), F.lit(0)).cast("bigint").alias("files"),
        F.min("date_entered").alias("first_entered"),
        F.max("date_entered").alias("last_entered"),
        F.max("last_updated").alias("last_update"))
