"""Sync jobs: policy changes since the last checkpoint to validated ACL work items.

Each public function takes a session and the folder of project tables and returns a
DataFrame. ``policy_sync`` composes the whole run; the others are its steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeacl.functions.urls import depth
from lakeacl.operators import changes, grants, ledger as ledger_ops, transactions as tx, validation, workitems
from lakeacl.operators.catalog import KEY
from lakeacl.operators.principals import item_principals
from lakeacl.plans.context import Lake
from lakeacl.session import materialize
from lakeacl.sources.sinks import append_run
from lakeacl.sources.tables import Tables

TXN_COLUMNS = ["repository_name", "id", "item", "url", "trans_type", "trans_mode", "trans_action"]


def change_range_read(spark: SparkSession, folder: str, after: int | None = 1000,
                      upto: int | None = None) -> DataFrame:
    """Change images after the checkpoint ``after`` up to ``upto`` (default: the newest)."""
    return changes.range_read(Tables(spark, folder).policy_changes, after, upto).select(
        "version", "seq", "op", "repository_name", "id")


def change_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Hive change images with kind, enabled flag and resource list."""
    return changes.classify(Tables(spark, folder).policy_changes).select(
        "seq", "op", "version", "repository_name", "id", "kind", "enabled", "resource")


def _net(spark: SparkSession, folder: str, after: int | None, upto: int | None) -> DataFrame:
    in_range = changes.range_read(Tables(spark, folder).policy_changes, after, upto)
    return materialize(changes.net_images(changes.classify(in_range)))


def update_net_image(spark: SparkSession, folder: str, after: int | None = 1000,
                     upto: int | None = None) -> DataFrame:
    """One net before and after image per policy over the changes that ``change_range_read`` gives."""
    return _net(spark, folder, after, upto).select(*changes.NET_COLUMNS)


def policy_diff(spark: SparkSession, folder: str, after: int | None = 1000,
                upto: int | None = None) -> DataFrame:
    """Principals and accesses added or removed per item of updated policies."""
    return changes.diff(_net(spark, folder, after, upto))


def resource_list_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per path of each change image's path list."""
    return changes.resource_paths(Tables(spark, folder).policy_changes)


def perm_map_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Item, principal and access rows of each change image's permission list."""
    return changes.perm_rows(Tables(spark, folder).policy_changes)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Images, policies, inserts, deletes and updates of each merge in the change feed."""
    return changes.merge_metrics(Tables(spark, folder).policy_changes)


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run log derived from the tables.

    Each merge version of the change feed is an ingest run whose checkpoint is that
    version. Each ledger run is a sync run; the ledger does not record which version it
    read up to, so its checkpoint is null.
    """
    t = Tables(spark, folder)
    merges = (changes.dedupe(t.policy_changes).groupBy("version")
              .agg(F.min("captured_at").alias("start_run"), F.max("captured_at").alias("end_run")))
    ingest = merges.select(F.lit("policy_ingest").alias("application"), F.col("version").alias("run_id"),
                           "start_run", "end_run", F.col("version").alias("checkpoint"))
    sync = (t.txn_ledger.groupBy("run_id")
            .agg(F.min("date_entered").alias("start_run"), F.max("date_entered").alias("end_run"))
            .select(F.lit("policy_sync").alias("application"), "run_id", "start_run", "end_run",
                    F.lit(None).cast("bigint").alias("checkpoint")))
    return ingest.unionByName(sync)


def latest_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpoint of the newest run of each application."""
    return changes.latest_checkpoint(runs(spark, folder))


def _catalog(lake: Lake) -> tx.Catalog:
    return tx.Catalog(lake.t.hive_dbs, lake.t.hive_tbls, lake.t.hive_sds, lake.base_url)


def _images(spark: SparkSession, folder: str, after: int | None, upto: int | None) -> tx.Images:
    return tx.Images(_net(spark, folder, after, upto), _catalog(Lake(spark, folder)))


def txn_new_policy(spark: SparkSession, folder: str, after: int | None = 1000,
                   upto: int | None = None) -> DataFrame:
    """Type 1: grant work for newly inserted enabled policies."""
    return tx.new_policy(_images(spark, folder, after, upto)).select(*TXN_COLUMNS)


def txn_deleted_policy(spark: SparkSession, folder: str, after: int | None = 1000,
                       upto: int | None = None) -> DataFrame:
    """Type 2: revoke work for deleted policies that were enabled."""
    return tx.deleted_policy(_images(spark, folder, after, upto)).select(*TXN_COLUMNS)


def txn_status_change(spark: SparkSession, folder: str, after: int | None = 1000,
                      upto: int | None = None) -> DataFrame:
    """Types 3 and 4: grant on enable, revoke on disable."""
    return tx.status_change(_images(spark, folder, after, upto)).select(*TXN_COLUMNS)


def txn_principal_change(spark: SparkSession, folder: str, after: int | None = 1000,
                         upto: int | None = None) -> DataFrame:
    """Types 5 and 6: revoke dropped principals, grant added ones."""
    return tx.principal_change(_images(spark, folder, after, upto))


def txn_access_change(spark: SparkSession, folder: str, after: int | None = 1000,
                      upto: int | None = None) -> DataFrame:
    """Types 7 and 8: re-grant the whole new permission when accesses change."""
    return tx.access_change(_images(spark, folder, after, upto))


def txn_path_change(spark: SparkSession, folder: str, after: int | None = 1000,
                    upto: int | None = None) -> DataFrame:
    """Types 9 and 10: revoke on paths no longer covered, grant on new ones."""
    return tx.path_change(_images(spark, folder, after, upto))


def txn_table_mode_flip(spark: SparkSession, folder: str, after: int | None = 1000,
                        upto: int | None = None) -> DataFrame:
    """Type 14: Inclusion and Exclusion swapped."""
    return tx.table_mode_flip(_images(spark, folder, after, upto))


def txn_table_list_change(spark: SparkSession, folder: str, after: int | None = 1000,
                          upto: int | None = None) -> DataFrame:
    """Types 15-18: the table list changed within one mode."""
    return tx.table_list_change(_images(spark, folder, after, upto))


def txn_database_listing(spark: SparkSession, folder: str, allow_database_ls: bool = True) -> DataFrame:
    """Types 19 and 20: database-folder listing for principals with table grants only.

    Without ``allow_database_ls`` listing access is not managed and there are no rows. A sync
    run leaves this work out.
    """
    lake = Lake(spark, folder)
    new, old = ((lake.named(rank).join(members, KEY), places) for rank in (1, 2) for members, places in [lake.extents(rank)])
    out = tx.database_listing(*new, *old, lake.t.hive_dbs, lake.base_url, ["group"])
    return out.where(F.lit(allow_database_ls))


def full_resync(spark: SparkSession, folder: str) -> DataFrame:
    """Type 11: the current grants of every enabled policy as fresh work items."""
    lake = Lake(spark, folder)
    return tx.resync(lake.policies(), lake.scope(), lake.aces)


def txn_policy_resync(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """Type 11 for chosen policies; by default those with aborted work in the ledger."""
    lake = Lake(spark, folder)
    if keys is None:
        keys = (lake.t.txn_ledger.where(F.col("trans_status") == "Abort")
                .select("repository_name", "policy_id").distinct())
    return full_resync(spark, folder).join(keys, ["repository_name", "policy_id"], "left_semi")


def transaction_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Starting status and main reason of each ledger row."""
    return tx.classify(Tables(spark, folder).txn_ledger)


def inflight_abort(spark: SparkSession, folder: str) -> DataFrame:
    """In-flight work undone by newer validated work of the same policy."""
    return validation.inflight_abort(Tables(spark, folder).txn_ledger)


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Validated work repeating earlier work, marked duplicate."""
    return validation.duplicates(Tables(spark, folder).txn_ledger)


def rule_of_maximum(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-of-maximum permission of each principal in validated modify work."""
    lake = Lake(spark, folder)
    return validation.rule_of_maximum(lake.t.txn_ledger, lake.rgrants_for(validation.modify_targets(lake.t.txn_ledger)))


def policy_conflict_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Principals in validated work covered by several policies."""
    lake = Lake(spark, folder)
    return validation.conflict_detect(lake.t.txn_ledger, lake.rgrants_for(validation.modify_targets(lake.t.txn_ledger)))


def exact_path_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each validated row's user, the highest other policy granting on the same path."""
    lake = Lake(spark, folder)
    users = validation.validated_users(lake.t.txn_ledger).withColumnRenamed("storage_url", "url")
    return validation.exact_path_conflicts(lake.t.txn_ledger, lake.rgrants_for(users))


def conflict_override(spark: SparkSession, folder: str) -> DataFrame:
    """Override work items carrying the rule-of-maximum permission for conflicted principals."""
    lake = Lake(spark, folder)
    return validation.conflict_override(lake.t.txn_ledger, lake.rgrants_for(validation.modify_targets(lake.t.txn_ledger)))


def surviving_grant_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Work that restores what policies still grant where validated recursive work would take it."""
    lake = Lake(spark, folder)
    rgrants = lake.rgrants_for(validation.recursive_work(lake.t.txn_ledger), below=True)
    return validation.overrides(validation.surviving_grants(lake.t.txn_ledger, rgrants))


def ledger_validation(spark: SparkSession, folder: str) -> DataFrame:
    """New status and entry text of every ledger row after the whole validation."""
    lake = Lake(spark, folder)
    ledger = lake.t.txn_ledger
    conflicts = materialize(validation.conflicted(ledger, lake.rgrants_for(validation.modify_targets(ledger))))
    return validation.settled(ledger, validation.inflight_abort(ledger), conflicts)


def abort_resync(spark: SparkSession, folder: str) -> DataFrame:
    """Work that brings the principals of aborted work items back to what policies grant."""
    lake = Lake(spark, folder)
    ledger = lake.t.txn_ledger
    aborts = materialize(validation.inflight_abort(ledger))
    return validation.resync_aborted(ledger, aborts, lake.rgrants_for(validation.half_applied(ledger, aborts), below=True))


def txn_recalculate(spark: SparkSession, folder: str) -> DataFrame:
    """Validated rows with conflicted principals removed from their entry text."""
    lake = Lake(spark, folder)
    rgrants = lake.rgrants_for(validation.modify_targets(lake.t.txn_ledger))
    return validation.recalculate(lake.t.txn_ledger, validation.conflicted(lake.t.txn_ledger, rgrants))


def work_item_export(spark: SparkSession, folder: str) -> DataFrame:
    """Queue messages of pending work items."""
    return validation.export_messages(Tables(spark, folder).txn_ledger)


def transaction_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows per sync run and status."""
    return ledger_ops.status_summary(Tables(spark, folder).txn_ledger)


def sync_requests(img: tx.Images) -> DataFrame:
    """Every typed request of the net images; removes use the before image's items,
    modifies the after image's. A flip of the enabled flag suppresses the finer types."""
    parts = [tx.new_policy(img), tx.deleted_policy(img), tx.status_change(img),
             tx.principal_change(img).drop("access"), tx.access_change(img).drop("users", "groups", "access"),
             tx.path_change(img), tx.table_mode_flip(img), tx.table_list_change(img), tx.outlying_tables(img)]
    reqs = [workitems.as_requests(p, "after") for p in parts]
    out = reqs[0]
    for r in reqs[1:]:
        out = out.unionByName(r)
    return out.withColumn("side", F.when(F.col("trans_mode") == "remove", "before").otherwise("after"))


def sync_items(img: tx.Images) -> DataFrame:
    return (img.items("before").withColumn("side", F.lit("before"))
            .unionByName(img.items("after").withColumn("side", F.lit("after"))))


def granted(lake: Lake, policies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Target urls of ``policies``, and their grants resolved to object ids with letter masks."""
    img = tx.Images(materialize(policies), _catalog(lake))
    named = (item_principals(img.items("after"), KEY, carry=("perms",))
             .select(*KEY, "principal_type", "principal", F.explode("perms").alias("access")))
    targets = img.targets("after").where("url is not null")
    rows = grants.resolved_grants(named.join(targets, KEY).distinct(), lake.t.exclusion_rules,
                                  lake.t.directory_entries, lake.t.perm_rules)
    return targets.select("url").distinct(), materialize(rows)


def settle(new_rows: DataFrame, ledger: DataFrame, rgrants: DataFrame, run_id: int) -> DataFrame:
    """All work items that a run decides: its new rows, and the ledger's rows that it changes.

    New and stored rows are validated together, so stored work that still waits is queued too, and
    work that the new rows undo is aborted. Where rows hold a principal with a conflict, or recursive
    work would take what policies still grant, rows of its own carry the rule-of-maximum permission;
    others bring the principals of aborted work back to what is granted. These rows have the greatest
    ids, so they apply last, upper folders first.
    """
    cols, places = workitems.LEDGER_COLUMNS, ["url", "principal_type", "oid"]
    work = materialize(ledger.select(*cols, F.lit(True).alias("stored")).unionByName(new_rows.select(*cols, F.lit(False).alias("stored"))))
    aborts = materialize(validation.inflight_abort(work))
    conflicts = materialize(validation.conflicted(work, rgrants))
    final = validation.settled(work, aborts, conflicts).select("txn_id", "new_status", F.col("acentry").alias("entries"))
    changed = ~F.col("stored") | (F.col("new_status") != F.col("trans_status")) | ~F.col("entries").eqNullSafe(F.col("acentry"))
    rows = work.join(final, "txn_id").where(changed).select(
        *[F.col({"trans_status": "new_status", "acentry": "entries"}.get(c, c)).alias(c) for c in cols])

    restored = conflicts.select(*places, "rwx", "min_policy_id").unionByName(validation.surviving_grants(work, rgrants)).dropDuplicates(places)
    overrides = (validation.overrides(restored).join(restored.select(*places, "min_policy_id"), places)
                 .withColumn("trans_reason", F.lit("Rule of maximum override. ")).withColumn("step", F.lit(0)))
    resync = (validation.resync_aborted(work, aborts, rgrants).withColumn("repository_name", F.lit("Global"))
              .withColumn("min_policy_id", F.lit(None).cast("bigint"))
              .withColumn("trans_reason", F.lit("Resync after aborted work. ")).withColumn("step", F.lit(1)))
    newest = work.select(F.max("txn_id")).first()[0] or 0
    added = workitems.numbered(overrides.unionByName(resync).withColumn("depth", depth("url")), ["step", "depth", *places], newest)
    return rows.unionByName(workitems.corrections(added, run_id).withColumn("trans_status", F.lit("Queued")))


def recorded_work(lake: Lake, net: DataFrame, ledger: DataFrame, run_id: int, entered_at: str) -> DataFrame:
    """The run's work items before validation, numbered on from the ledger's greatest id."""
    img = tx.Images(net, _catalog(lake))
    rows = materialize(workitems.record(sync_requests(img), sync_items(img), lake.t.exclusion_rules,
                                        lake.t.directory_entries, lake.t.perm_rules, run_id, entered_at))
    newest = ledger.select(F.max("txn_id")).first()[0] or 0
    # Revokes come before grants, so a principal that one policy drops and another adds keeps access.
    order = [F.desc("trans_mode"), "trans_type", "repository_name", "policy_id", "storage_url", "txn_id"]
    return materialize(workitems.numbered(rows, order, newest))


def sync_run(lake: Lake, net: DataFrame, ledger: DataFrame, run_id: int, entered_at: str, rgrants: DataFrame) -> DataFrame:
    """One sync run: work for the policy changes ``net``, settled together with ``ledger``.

    ``rgrants`` are the grants in force after the changes.
    """
    return settle(recorded_work(lake, materialize(net), ledger, run_id, entered_at), ledger, rgrants, run_id)


def sync_states(lake: Lake, old: DataFrame, new: DataFrame, ledger: DataFrame, run_id: int, entered_at: str,
                others: DataFrame | None = None) -> DataFrame:
    """The sync run that turns the access of one state of the policies (``newest_images``) into that of another.

    ``others`` are resolved grants that hold beside those of the policies and must survive the run.
    """
    before, after = changes.in_force(old), changes.in_force(new)
    _, rgrants = granted(lake, after.where("after_enabled"))
    if others is not None:
        rgrants = rgrants.unionByName(others)
    return sync_run(lake, changes.between(before, after), ledger, run_id, entered_at, rgrants)


def policy_sync(spark: SparkSession, folder: str, after: int | None = 1000, upto: int | None = None,
                run_id: int | None = None) -> DataFrame:
    """Work items that one sync run decides, for the policy changes after checkpoint ``after``.

    Without a checkpoint (None) every policy counts as new, as in a first run. The run id
    defaults to one above the ledger's newest run; entries are stamped with the newest
    change capture time, so a rerun gives the same rows.
    """
    lake = Lake(spark, folder)
    feed, ledger = lake.t.policy_changes, lake.t.txn_ledger
    images = changes.classify(changes.range_read(feed, None, upto))
    old = images.where(F.lit(False) if after is None else F.col("version") <= after)
    rid = run_id if run_id is not None else (ledger.select(F.max("run_id")).first()[0] or 0) + 1
    stamp = feed.select(F.max("captured_at").cast("string")).first()[0]
    return sync_states(lake, *(materialize(changes.newest_images(x)) for x in (old, images)), ledger, rid, stamp)


def current_ledger(recorded: DataFrame, log: DataFrame) -> DataFrame:
    """The ledger after sync runs: ``recorded`` and the rows of ``log``, each as the last run (``sync_run``) left it."""
    cols = workitems.LEDGER_COLUMNS
    newest = log.groupBy("txn_id").agg(F.max_by(F.struct(*cols[1:]), "sync_run").alias("row")).select("txn_id", "row.*")
    return recorded.select(*cols).join(newest, "txn_id", "left_anti").unionByName(newest.select(*cols))


def incremental_sync_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                            state: str | None = None) -> DataFrame:
    """The sync run applied to each new slice of the change feed as it arrives.

    Every micro-batch is one run. It adds its images to the newest ones of the batches before,
    and the policies that thereby change give its work items, settled against the ledger and the
    work of earlier runs. Changes that come again, late or apart from their before image thus do
    no harm. The stream checkpoint records which slices are done, so a restart resumes after the
    last completed run, and a repeated run replaces its own folders. To resume, pass the same
    ``state`` folder again; without one the stream starts afresh. Returns each work item once, as
    the last run left it.
    """
    from lakeacl.session import new_run_dir
    from lakeacl.streaming import events

    state = state or new_run_dir(spark, "incremental_sync")
    lake = Lake(spark, folder)
    base = lake.t.txn_ledger
    first_run = (base.select(F.max("run_id")).first()[0] or 0) + 1
    stream = events.table_stream(spark, events.table_glob(folder, "policy_changes"), "policy_changes", max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        run = first_run + batch_id
        images = changes.newest_images(changes.classify(batch))
        old, ledger = images.limit(0), base
        if batch_id:
            old = spark.read.parquet(f"{state}/policies/sync_run={run - 1}")
            ledger = current_ledger(base, spark.read.parquet(f"{state}/ledger").where(F.col("sync_run") < run))
        append_run(changes.newest_images(old.unionByName(images)), f"{state}/policies", "sync_run", run)
        new = spark.read.parquet(f"{state}/policies/sync_run={run}")
        stamp = batch.select(F.max("captured_at").cast("string")).first()[0]
        append_run(sync_states(lake, old, new, materialize(ledger), run, stamp), f"{state}/ledger", "sync_run", run)

    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_ledger(base.limit(0), spark.read.parquet(f"{state}/ledger"))
