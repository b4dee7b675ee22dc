"""Runnable jobs: each reads the tables of ``folder`` and writes its results under ``out``.

- ``run_ingest``: metastore copies, staging, the merged policy table, change-feed
  images (partitioned by version), the grant snapshot, unknown databases, a run row.
- ``run_sync``: the work items that the run adds or changes (ledger partition), their queue
  messages, the policies it read, and last the run row with its checkpoint, which commits it.
- ``run_path_sync``: the same for policies on HDFS paths, in the same ledger.
- ``run_schedule``: names in the ledger the work item that each runnable one waits for.
- ``run_ingest_sync``: ingest and sync, the sync reading the change feed that the ingest wrote.
- ``run_quarantine``: the records that no job can read.
- ``run_apply``: resulting ACL entries, resume batches, per-item counters with
  ``acl_count`` and the folded transaction state.
- ``run_audit``: stamped findings appended under their audit time.

Every table a job reads back from ``out`` is first written to the shared folder, so a
table is never overwritten while it is being read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeacl.operators import acls, audit, catalog, changes, ledger, policies, quarantine, schedule, validation
from lakeacl.operators.feed import written_images
from lakeacl.plans import paths
from lakeacl.plans import sync as sync_plans
from lakeacl.plans.context import Lake
from lakeacl.session import materialize
from lakeacl.sources.sinks import append_run, replace_table, stamp, write_messages


#: Columns of the log of sync runs.
RUN_COLUMNS = "application string, after bigint, checkpoint bigint, end_run timestamp, run_id bigint"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where no write to it has ever finished. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def run_ingest(spark: SparkSession, folder: str, out: str, version: int | None = None) -> dict[str, int]:
    lake = Lake(spark, folder)
    for name in ("hive_dbs", "hive_tbls", "hive_sds"):
        replace_table(lake.t.read(name), f"{out}/{name}")
    staged = lake.staged()
    replace_table(staged, f"{out}/staging")
    new = lake.policies()
    previous = _read(spark, f"{out}/policies")
    old = materialize(previous) if previous is not None else new.limit(0)
    feed_path = f"{out}/policy_changes"
    feed = _read(spark, feed_path)
    last, newest = feed.select(F.max("version"), F.max("seq")).first() if feed is not None else (None, None)
    version = version or (last or 0) + 1
    images = materialize(written_images(old, new, lake.t.hive_dbs, version, newest or 0))
    n_new = new.count()
    if n_new:
        # The feed comes first: a run that breaks here repeats its images, which does no harm, and loses none.
        append_run(images, feed_path, "version", version)
        replace_table(new, f"{out}/policies")
        replace_table(lake.grants(), f"{out}/grant_snapshot")
    expanded = catalog.expand_databases(staged.where(policies.is_hive_policy()), lake.t.hive_dbs)
    unknown = catalog.database_locations(expanded, lake.t.hive_dbs).where(F.size("unknown") > 0)
    replace_table(unknown, f"{out}/unknown_databases")
    counts = {"version": version, "staged": staged.count(), "policies": n_new, "images": images.count()}
    run = spark.createDataFrame([(version, counts["staged"], n_new, counts["images"])],
                                "version bigint, staged bigint, policies bigint, images bigint")
    append_run(run.withColumn("finished_at", F.current_timestamp()), f"{out}/ingest_runs", "version", version)
    return counts


def committed_runs(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Sync runs that finished, each with the change-feed version it read up to (``checkpoint``)."""
    runs = _read(spark, f"{out}/runs")
    if runs is None:
        return spark.createDataFrame([], RUN_COLUMNS)
    return runs.where(F.lit(True) if before is None else F.col("run_id") < before)


def ledger_state(recorded: DataFrame, out: str, before: int | None = None) -> DataFrame:
    """The ledger as committed sync runs left it: ``recorded`` with their new rows and changes."""
    log = _read(recorded.sparkSession, f"{out}/txn_ledger")
    if log is None:
        return recorded
    runs = committed_runs(recorded.sparkSession, out, before).select(F.col("run_id").alias("sync_run"))
    return sync_plans.current_ledger(recorded, log.join(runs, "sync_run", "left_semi"))


def run_sync(spark: SparkSession, folder: str, out: str, after: int | None = None, run_id: int | None = None,
             upto: int | None = None, feed: DataFrame | None = None) -> dict[str, int | None]:
    """One sync run, from the policies that the last committed run left to the change feed's newest ones.

    The run writes the policies it read, the work items it decided and their queue messages, each
    under its own id, and its row in ``runs`` last. That row commits it: without it, later runs and
    ``ledger_state`` see nothing of the run, and the next one takes its id and replaces what it wrote.
    Each work item thus stands once, wherever a run broke. Readers of ``work_items`` should take the
    folders of committed runs only.

    ``after`` stands in for the last run's policies where there is none: the policies as of that
    version. ``upto`` limits what is read of the feed, and ``run_id`` repeats a run. ``feed`` is the
    change feed to sync, by default that of ``folder``.

    What HDFS policies grant, as of the last committed ``run_path_sync``, survives the run.
    """
    lake = Lake(spark, folder)
    feed = lake.t.policy_changes if feed is None else feed
    rid = next_run(lake, out) if run_id is None else run_id
    last = last_run(spark, out, "policy_sync", rid)
    ledger = materialize(ledger_state(lake.t.txn_ledger, out, rid))
    images = changes.classify(changes.range_read(feed, None, upto))
    if last is not None:
        old, after = spark.read.parquet(f"{out}/synced_policies/run_id={last['run_id']}"), last["checkpoint"]
    else:
        old = changes.newest_images(images.where(F.lit(False) if after is None else F.col("version") <= after))
    append_run(changes.newest_images(images), f"{out}/synced_policies", "run_id", rid)
    new = spark.read.parquet(f"{out}/synced_policies/run_id={rid}")
    checkpoint, stamped = changes.range_read(feed, None, upto).select(F.max("version"), F.max("captured_at").cast("string")).first()
    synced = last_run(spark, out, "path_sync", rid)
    others = paths.path_grants(lake, spark.read.parquet(f"{out}/synced_path_policies/run_id={synced['run_id']}")) if synced else None
    work = sync_plans.sync_states(lake, materialize(old), new, ledger, rid, stamped, others)
    return commit_run(work, out, "policy_sync", rid, after, checkpoint)


def next_run(lake: Lake, out: str) -> int:
    """The id of the next sync run: one above those of the ledger and of all committed runs."""
    return 1 + max(df.select(F.max("run_id")).first()[0] or 0 for df in (lake.t.txn_ledger, committed_runs(lake.spark, out)))


def last_run(spark: SparkSession, out: str, application: str, before: int) -> Row | None:
    """``run_id`` and ``checkpoint`` of an application's newest committed run before run ``before``."""
    runs = committed_runs(spark, out, before).where(F.col("application") == application)
    return runs.orderBy(F.desc("run_id")).select("run_id", "checkpoint").first()


def commit_run(work: DataFrame, out: str, application: str, run_id: int, after: int | None, checkpoint: int | None) -> dict[str, int | None]:
    """Write a run's ledger rows ``work`` and their queue messages, then the row in ``runs`` that makes them count."""
    spark = work.sparkSession
    append_run(work, f"{out}/txn_ledger", "sync_run", run_id)
    rows = spark.read.parquet(f"{out}/txn_ledger/sync_run={run_id}")
    queued = rows.where(F.col("trans_status") == "Queued").withColumn("trans_status", F.lit("Pending"))
    write_messages(validation.export_messages(queued), f"{out}/work_items/run_id={run_id}")
    run = spark.createDataFrame([(application, after, checkpoint, None, run_id)], RUN_COLUMNS)
    append_run(run.withColumn("end_run", F.current_timestamp()), f"{out}/runs", "run_id", run_id)
    return {"run_id": run_id, "after": after, "checkpoint": checkpoint, "rows": rows.count(), "queued": queued.count(),
            "aborts": rows.where(F.col("trans_status") == "Abort").count()}


def run_path_sync(spark: SparkSession, folder: str, out: str, upto: int | None = None) -> dict[str, int | None]:
    """One sync run for policies on HDFS paths, from the policies that its last committed run left.

    Its work items join the ledger of ``run_sync`` and are validated with it, against the grants of hive
    and HDFS policies together. The run is committed in the same way.
    """
    lake = Lake(spark, folder)
    rid = next_run(lake, out)
    last = last_run(spark, out, "path_sync", rid)
    feed = changes.range_read(lake.t.policy_changes, None, upto)
    append_run(paths.newest_policies(feed), f"{out}/synced_path_policies", "run_id", rid)
    new = spark.read.parquet(f"{out}/synced_path_policies/run_id={rid}")
    old = new.limit(0) if last is None else spark.read.parquet(f"{out}/synced_path_policies/run_id={last['run_id']}")
    ledger = materialize(ledger_state(lake.t.txn_ledger, out, rid))
    checkpoint = feed.select(F.max("version")).first()[0]
    return commit_run(paths.sync_states(lake, old, new, ledger, rid), out, "path_sync", rid, last and last["checkpoint"], checkpoint)


def run_schedule(spark: SparkSession, folder: str, out: str) -> dict[str, int]:
    """Write ``depends_on`` of the ledger's runnable work items, as a run that changes rows but queues no work again.

    ``schedule`` under ``out`` holds the waves; the ledger gets only the rows whose ``depends_on`` is new.
    """
    lake = Lake(spark, folder)
    rid = next_run(lake, out)
    ledger = materialize(ledger_state(lake.t.txn_ledger, out, rid))
    replace_table(schedule.waves(ledger), f"{out}/schedule")
    waves = spark.read.parquet(f"{out}/schedule")
    waits = waves.select("txn_id", F.col("depends_on").alias("awaited"))
    changed = ledger.join(waits, "txn_id").where(~F.col("awaited").eqNullSafe(F.col("depends_on")))
    append_run(changed.withColumn("depends_on", F.col("awaited")).drop("awaited"), f"{out}/txn_ledger", "sync_run", rid)
    run = spark.createDataFrame([("schedule", None, None, None, rid)], RUN_COLUMNS)
    append_run(run.withColumn("end_run", F.current_timestamp()), f"{out}/runs", "run_id", rid)
    return {"run_id": rid, "items": waves.count(), "waves": (waves.select(F.max("wave")).first()[0] or 0) + 1,
            "changed": spark.read.parquet(f"{out}/txn_ledger/sync_run={rid}").count()}


def run_ingest_sync(spark: SparkSession, folder: str, out: str) -> dict[str, int | None]:
    """Ingest the newest polls, then sync what the ingest's own change feed tells; without a new poll, no work is added."""
    run_ingest(spark, folder, out)
    return run_sync(spark, folder, out, feed=spark.read.parquet(f"{out}/policy_changes"))


def run_quarantine(spark: SparkSession, folder: str, out: str) -> dict[str, int]:
    """Write the records that no job can read, for their owners; the other jobs go on without them."""
    t = Lake(spark, folder).t
    replace_table(quarantine.unreadable(t.policy_changes, t.txn_events, t.txn_ledger), f"{out}/unreadable_records")
    return {"unreadable": spark.read.parquet(f"{out}/unreadable_records").count()}


def run_apply(spark: SparkSession, folder: str, out: str) -> dict[str, int]:
    lake = Lake(spark, folder)
    t = lake.t
    result = acls.apply(t.txn_ledger, t.lake_objects)
    replace_table(result, f"{out}/acls")
    replace_table(acls.batch_resume(t.txn_ledger, t.txn_events, t.lake_objects), f"{out}/batches")
    counters = acls.apply_counters(t.txn_ledger, t.lake_objects)
    items = t.txn_ledger.select("txn_id", "trans_action")
    with_count = counters.join(items, "txn_id").withColumn(
        "acl_count", F.when(F.col("trans_action") == acls.RECURSIVE, F.col("files")).otherwise(F.lit(1)))
    replace_table(with_count.drop("trans_action"), f"{out}/apply_counters")
    replace_table(ledger.lifecycle(t.txn_ledger, t.txn_events), f"{out}/txn_state")
    return {"acl_entries": spark.read.parquet(f"{out}/acls").count()}


def run_audit(spark: SparkSession, folder: str, out: str, at: str, lake_wide: bool = False) -> dict[str, int]:
    lake = Lake(spark, folder)
    run = re.sub(r"\D", "", at)
    findings = audit.granted_path_audit(lake.effective, lake.t.lake_objects, lake.t.directory_entries)
    append_run(stamp(findings, at), f"{out}/findings", "audit_run", run)
    counts = {"findings": findings.count()}
    if lake_wide:
        wide = audit.lake_wide_audit(lake.rgrants, lake.t.lake_objects, lake.t.directory_entries)
        append_run(stamp(wide, at), f"{out}/lake_findings", "audit_run", run)
        counts["lake_findings"] = spark.read.parquet(f"{out}/lake_findings").count()
    return counts
