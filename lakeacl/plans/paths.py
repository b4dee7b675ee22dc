"""Sync of policies on HDFS paths, whose folders hive policies may grant on too.

Access at a folder is what policies of both kinds give there or above. So a path policy that ends
takes away only what no hive policy grants, and one that begins adds only what is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeacl.functions.acl import ace_text, rwx
from lakeacl.functions.text import path_list
from lakeacl.functions.urls import ancestors, rewrite_location
from lakeacl.operators import changes, workitems
from lakeacl.operators.catalog import KEY, table_scope
from lakeacl.operators.transactions import image_scope_input
from lakeacl.plans.context import Lake
from lakeacl.plans.replay import letters_given
from lakeacl.plans.sync import settle
from lakeacl.session import materialize

#: A policy as it was before (``old``) or after (``new``) the changes.
SIDE = [*KEY, "side"]
PLACE = ["url", "principal_type", "oid"]


def newest_policies(feed: DataFrame) -> DataFrame:
    """The last image of each policy of any service. Before images say nothing about what is in force."""
    return changes.newest_images(changes.with_kind(feed).where("op <> 3"), ("service",))


@dataclass
class Granted:
    """Where the policies of both sides grant, and what: ``targets`` (side key, ``service, url``) and ``letters`` (side key, principal, ``mask``)."""

    targets: DataFrame
    letters: DataFrame


def granted(lake: Lake, old: DataFrame, new: DataFrame) -> Granted:
    """Targets and letters of the enabled policies among the ``newest_policies`` before and after the changes."""
    images = old.withColumn("side", F.lit("old")).unionByName(new.withColumn("side", F.lit("new")))
    enabled = images.where("op <> 1 and enabled and service in ('hdfs', 'hive')")
    states = materialize(enabled.select(*SIDE, "service", *[F.col(f).alias(f"after_{f}") for f in changes.IMAGE_FIELDS[:7]]))
    listed = (states.where("service = 'hdfs'").select(*SIDE, F.explode(path_list("after_resource")).alias("path"))
              .select(*SIDE, rewrite_location("path", lake.base_url).alias("url")).where("url is not null").distinct())
    tables = table_scope(image_scope_input(states.where("service = 'hive'"), "after", SIDE), lake.t.hive_dbs, lake.t.hive_tbls,
                         lake.t.hive_sds, lake.base_url, SIDE).select(*SIDE, "url").distinct()
    targets = listed.withColumn("service", F.lit("hdfs")).unionByName(tables.withColumn("service", F.lit("hive")))
    return Granted(materialize(targets), materialize(letters_given(lake, states, SIDE)))


def changed_access(given: Granted) -> DataFrame:
    """``url, principal_type, oid, old_rwx, new_rwx, trans_mode`` where letters changed at a folder that a path policy names.

    Those folders first find the policies that grant there or above; only these policies' letters are
    then read, so grants never spread over all tables.
    """
    places = given.targets.where("service = 'hdfs'").select("url").distinct()
    above = places.select(F.col("url").alias("place"), F.explode(ancestors("url")).alias("url"))
    reaching = above.join(given.targets, "url").select("place", *SIDE).distinct()
    masks = {side: F.coalesce(F.bit_or(F.when(F.col("side") == side, F.col("mask"))), F.lit(0)) for side in ("old", "new")}
    held = (reaching.join(given.letters, SIDE).groupBy(F.col("place").alias("url"), *PLACE[1:])
            .agg(*[mask.alias(side) for side, mask in masks.items()]))
    return held.where("old <> new").select(*PLACE, rwx("old").alias("old_rwx"), rwx("new").alias("new_rwx"),
                                           F.when(F.col("new") == 0, "remove").otherwise("modify").alias("trans_mode"))


def in_force(given: Granted) -> DataFrame:
    """The resolved grants that hold after the changes."""
    return materialize(given.targets.where("side = 'new'").join(given.letters, SIDE).select(*KEY, *PLACE, "mask").distinct())


def path_grants(lake: Lake, policies: DataFrame) -> DataFrame:
    """The resolved grants of the HDFS policies among the ``newest_policies``."""
    named = policies.where("service = 'hdfs'")
    return in_force(granted(lake, named.limit(0), named))


def hdfs_policy_sync(spark: SparkSession, folder: str, after: int | None = 1000, upto: int | None = None) -> DataFrame:
    """Whose access changes at the folders of HDFS policies, for the policy changes after checkpoint ``after``.

    Without a checkpoint (None) every policy counts as new.
    """
    lake = Lake(spark, folder)
    feed = changes.range_read(lake.t.policy_changes, None, upto)
    old = feed.where(F.lit(False) if after is None else F.col("version") <= after)
    return changed_access(granted(lake, newest_policies(old), newest_policies(feed)))


def sync_states(lake: Lake, old: DataFrame, new: DataFrame, ledger: DataFrame, run_id: int) -> DataFrame:
    """Ledger rows of the run that turns the access of the ``newest_policies`` ``old`` into that of ``new``.

    They are validated together with ``ledger``, so what hive policies grant below a folder is restored
    where the run's recursive work would take it.
    """
    given = granted(lake, old, new)
    removed = F.col("trans_mode") == "remove"
    rows = changed_access(given).select(
        *PLACE, "trans_mode", F.when(removed, "").otherwise(F.col("new_rwx")).alias("rwx"),
        F.when(removed, ace_text("principal_type", "oid")).otherwise(ace_text("principal_type", "oid", "new_rwx")).alias("acentry"),
        F.lit("setAccessControlRecursive").alias("trans_action"), F.lit("Validate").alias("trans_status"),
        F.lit("Path policy changed. ").alias("trans_reason"), F.lit("Global").alias("repository_name"),
        F.lit(11).alias("trans_type"), F.lit(None).cast("bigint").alias("min_policy_id"))
    newest = ledger.select(F.max("txn_id")).first()[0] or 0
    work = workitems.corrections(workitems.numbered(rows, [F.desc("trans_mode"), *PLACE], newest), run_id)
    return settle(work, ledger, in_force(given), run_id)
