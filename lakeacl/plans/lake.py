"""Lake jobs: applying ACL work to the inventory, worker state and the audits.

Each public function takes a session and the folder of project tables and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeacl.operators import access, acls, audit, catalog, ledger, quarantine, schedule
from lakeacl.operators.catalog import KEY
from lakeacl.plans.context import Lake
from lakeacl.sources.tables import Tables


def acl_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Granted letters of each named access entry of every object: the actual permissions."""
    return acls.actual_letters(Tables(spark, folder).lake_objects)


def orphan_acl_entries(spark: SparkSession, folder: str) -> DataFrame:
    """ACL entries naming object ids that the directory does not know."""
    t = Tables(spark, folder)
    return acls.orphan_entries(t.lake_objects, t.directory_entries)


def granted_path_acls(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ACL text of each granted path."""
    lake = Lake(spark, folder)
    places = lake.scope().join(lake.named().select(*KEY).distinct(), KEY, "left_semi")
    return acls.granted_path_acls(places, lake.t.lake_objects)


def storage_url_split(spark: SparkSession, folder: str) -> DataFrame:
    """Account, container and directory of every lake object URL."""
    return acls.url_split(Tables(spark, folder).lake_objects)


def acl_modify_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that pending recursive modify work sets."""
    t = Tables(spark, folder)
    return acls.modify_recursive(t.txn_ledger, t.lake_objects)


def acl_remove_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """Existing entries that pending recursive remove work deletes."""
    t = Tables(spark, folder)
    return acls.remove_recursive(t.txn_ledger, t.lake_objects)


def acl_set_single(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that pending non-recursive work sets on single folders."""
    t = Tables(spark, folder)
    return acls.set_single(t.txn_ledger, t.lake_objects)


def acl_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Named ACL entries of every object after the runnable work is applied."""
    t = Tables(spark, folder)
    return acls.apply(t.txn_ledger, t.lake_objects)


def acl_apply_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Folders, files and unreadable objects each runnable work item reaches."""
    t = Tables(spark, folder)
    return acls.apply_counters(t.txn_ledger, t.lake_objects)


def acl_batch_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of 2,000 objects per recursive work item, after its resume token."""
    t = Tables(spark, folder)
    return acls.batch_resume(t.txn_ledger, t.txn_events, t.lake_objects)


def transaction_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's status, file count and token after its worker events."""
    t = Tables(spark, folder)
    return ledger.lifecycle(t.txn_ledger, t.txn_events)


def dead_letter_reprocess(spark: SparkSession, folder: str, requeue: bool = False) -> DataFrame:
    """Transactions named by dead-letter messages, marked poisoned."""
    t = Tables(spark, folder)
    return ledger.dead_letter_reprocess(t.txn_ledger, t.txn_events, requeue)


def _audit(lake: Lake) -> DataFrame:
    return audit.granted_path_audit(lake.effective, lake.t.lake_objects, lake.t.directory_entries)


def acl_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Expected against actual permissions on every granted path."""
    return _audit(Lake(spark, folder))


def recon_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Permissions policies grant on granted paths that the lake's ACLs lack."""
    a = _audit(Lake(spark, folder))
    return a.where(a.inconsistency == audit.MISSING).select(*audit.FINDING_KEY)


def recon_unexpected(spark: SparkSession, folder: str) -> DataFrame:
    """Permissions known identities hold on granted paths without a grant."""
    a = _audit(Lake(spark, folder))
    return a.where(a.inconsistency == audit.UNEXPECTED).select(*audit.FINDING_KEY)


def audit_summary_by_database(spark: SparkSession, folder: str) -> DataFrame:
    """Audit findings per database folder."""
    lake = Lake(spark, folder)
    return audit.summary_by_database(_audit(lake), lake.t.hive_dbs, lake.base_url)


def lake_wide_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every object with an ACL against the permissions it inherits from policies."""
    lake = Lake(spark, folder)
    return audit.lake_wide_audit(lake.rgrants, lake.t.lake_objects, lake.t.directory_entries)


def acl_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Work items that restore what the lake-wide audit finds missing."""
    lake = Lake(spark, folder)
    return audit.lake_wide_repair(lake.rgrants, lake.t.lake_objects, lake.t.directory_entries)


def acl_entry_limit(spark: SparkSession, folder: str, max_entries: int = 32) -> DataFrame:
    """Granted folders with the number of ACL entries they need, and whether the storage service takes as many."""
    lake = Lake(spark, folder)
    return audit.entry_limit(lake.rgrants, lake.t.lake_objects, max_entries)


def stale_access_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Work items that take away what deleted and disabled accounts still hold in the lake."""
    t = Tables(spark, folder)
    return access.stale_removal(t.lake_objects, t.directory_entries)


def table_access_report(spark: SparkSession, folder: str) -> DataFrame:
    """Who can read or write how many files and bytes of each table, by the ACLs that the lake holds."""
    t = Tables(spark, folder)
    return access.table_access(catalog.metastore_catalog(t.hive_dbs, t.hive_tbls, t.hive_sds), t.lake_objects, t.directory_entries)


def unreadable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Change images, dead letters and work items whose text cannot be parsed, for their owners to mend."""
    t = Tables(spark, folder)
    return quarantine.unreadable(t.policy_changes, t.txn_events, t.txn_ledger)


def transaction_lifecycle_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The lifecycle fold kept current by a stream over the event log.

    Runs the stream until the available events are consumed, in a fresh state folder
    under the session's checkpoint folder, writes the current state table there and
    returns it.
    """
    from lakeacl.session import new_run_dir
    from lakeacl.streaming import events

    state = new_run_dir(spark, "transaction_lifecycle")
    events.start_lifecycle(spark, events.table_glob(folder, "txn_events"), state, max_files).awaitTermination()
    current = events.lifecycle_state(spark, Tables(spark, folder).txn_ledger, state)
    current.write.mode("overwrite").parquet(f"{state}/current")
    return spark.read.parquet(f"{state}/current")


def dead_letter_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                       requeue: bool = False) -> DataFrame:
    """Dead-letter reprocessing driven by a stream over the event log."""
    from lakeacl.session import new_run_dir
    from lakeacl.streaming import events

    state = new_run_dir(spark, "dead_letters")
    events.start_dead_letters(spark, events.table_glob(folder, "txn_events"), state, max_files).awaitTermination()
    current = events.dead_letter_state(spark, Tables(spark, folder).txn_ledger, state, requeue)
    current.write.mode("overwrite").parquet(f"{state}/current")
    return spark.read.parquet(f"{state}/current")


def work_item_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Waves in which the ledger's runnable work items can run side by side, and what each item waits for."""
    return schedule.waves(Tables(spark, folder).txn_ledger)
