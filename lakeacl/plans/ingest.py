"""Ingest jobs: landed policy pages and the metastore to current policies and grants.

Each public function takes a session and the folder holding the project tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeacl.functions.urls import DEFAULT_BASE_URL
from lakeacl.operators import catalog, grants, policies, principals
from lakeacl.operators.catalog import KEY
from lakeacl.plans.context import Lake
from lakeacl.sources.tables import Tables


def policy_page_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per policy per poll with item, user and group counts and the accesses used."""
    return policies.page_flatten(Tables(spark, folder).policy_pages)


def hive_policy_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Hive policies of every poll that name their tables and at least one database."""
    return policies.hive_filter(Tables(spark, folder).policy_pages).select(
        "poll_id", "repository_name", "id", "repository_type", "databases")


def policy_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Raw policy rows in the staging shape."""
    return policies.normalize(Tables(spark, folder).policy_pages)


def policy_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Content fingerprint of each policy version, for skipping unchanged policies."""
    return policies.checksum(Tables(spark, folder).policy_pages)


def live_source_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Policies of each live source's newest poll: the staging table."""
    return Lake(spark, folder).staged().select("source_id", "repository_name", "id", "policy_name",
                                               "repository_type", "polled_at")


def policy_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Current hive policies of the live sources with their resolved database names."""
    return Lake(spark, folder).policies().select(*policies.INGEST_COLUMNS)


def policy_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge actions between the previous and the newest poll of every live source."""
    lake = Lake(spark, folder)
    return policies.merge_actions(lake.current(2), lake.current(1))


def policy_change_feed(spark: SparkSession, folder: str, version: int = 1) -> DataFrame:
    """Delete, insert and before/after images between the previous and newest policy tables."""
    lake = Lake(spark, folder)
    return policies.change_feed(lake.current(2), lake.current(1), version)


def policy_exclusion_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Which staged policies the merge leaves out, and why."""
    lake = Lake(spark, folder)
    return policies.exclusion_reasons(lake.staged(), lake.t.hive_dbs, lake.t.exclusion_rules)


def metastore_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The metastore's tables with their database and storage location."""
    t = Tables(spark, folder)
    return catalog.metastore_catalog(t.hive_dbs, t.hive_tbls, t.hive_sds)


def _hive_staged(lake: Lake) -> DataFrame:
    return lake.staged().where(policies.is_hive_policy())


def database_wildcard_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged hive policy's database list as single names, patterns resolved."""
    lake = Lake(spark, folder)
    return catalog.expand_databases(_hive_staged(lake), lake.t.hive_dbs).select(*KEY, "db_name", "known")


def database_location_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Known database names and locations of each policy, and the names nobody knows."""
    lake = Lake(spark, folder)
    lists = catalog.database_lists(_hive_staged(lake))
    located = catalog.database_locations(catalog.listed_databases(lists, lake.t.hive_dbs), lake.t.hive_dbs, ["db_list"])
    return lists.join(located, "db_list").drop("db_list")


def table_location_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and locations of the databases of each policy scoped to named tables."""
    lake = Lake(spark, folder)
    return catalog.policy_tables(lake.policies(), lake.t.hive_dbs, lake.t.hive_tbls, lake.t.hive_sds)


def table_scope_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Target lake folders of each policy from its table scope."""
    return Lake(spark, folder).scope().select(*KEY, "url", "level")


def storage_url_rewrite(spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every metastore location with its lake https URL."""
    t = Tables(spark, folder)
    return catalog.location_urls(t.hive_dbs, t.hive_sds, base_url)


def catalog_table_search(spark: SparkSession, folder: str, text: str = "dim") -> DataFrame:
    """Metastore tables whose name contains ``text``."""
    t = Tables(spark, folder)
    return catalog.table_search(t.hive_dbs, t.hive_tbls, text)


def catalog_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Partition column names of each table, from the partition folders in the inventory."""
    t = Tables(spark, folder)
    return catalog.partition_keys(t.hive_dbs, t.hive_tbls, t.hive_sds, t.lake_objects)


def grant_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Path, principal and access rows of every enabled policy."""
    return Lake(spark, folder).grants()


def principal_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and removed principals of each permission item."""
    lake = Lake(spark, folder)
    return principals.exclusion(lake.items(), lake.t.exclusion_rules)


def principal_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Directory object id of each user and group name the grants use; null if none matches."""
    lake = Lake(spark, folder)
    return principals.resolve(lake.kept_names(), lake.t.directory_entries)


def unresolved_principals(spark: SparkSession, folder: str) -> DataFrame:
    """Policy principals that match nobody, with the number of policies naming them."""
    lake = Lake(spark, folder)
    missing = principals.resolve(lake.kept_names(), lake.t.directory_entries).where(F.col("oid").isNull())
    counts = (lake.granting().groupBy("principal_type", "principal")
              .agg(F.count_distinct(*KEY).alias("n_policies")))
    return missing.join(counts, ["principal_type", "principal"]).select("principal_type", "principal",
                                                                         "n_policies")


def permission_fold(spark: SparkSession, folder: str, add_execute: bool = False) -> DataFrame:
    """Three-letter ACL permission of each permission item."""
    lake = Lake(spark, folder)
    return grants.fold(lake.items(), lake.t.perm_rules, add_execute)


def ace_build(spark: SparkSession, folder: str) -> DataFrame:
    """Access-control entry text of each permission item."""
    return Lake(spark, folder).aces.select(*KEY, "item", "acentry_modify", "acentry_remove")


def effective_access(spark: SparkSession, folder: str) -> DataFrame:
    """Who can do what on each granted lake path, by the rule of maximum."""
    return Lake(spark, folder).effective


def identity_cache_upsert(spark: SparkSession, folder: str, cache: DataFrame | None = None) -> DataFrame:
    """Cache of resolved principal object ids over every poll of the live sources.

    Every poll is treated as its source's latest: the ingest and grant jobs run with the
    poll id in the policy key, and each name they keep is resolved. Existing cache
    entries are updated, never deleted.
    """
    lake = Lake(spark, folder)
    key = ("poll_id", *KEY)
    polls = lake.t.policy_pages.select("poll_id", "polled_at").distinct()
    names = lake.granting(None, key).select("poll_id", "principal_type", "principal").distinct()
    kept = principals.mark_excluded(names, lake.t.exclusion_rules).where(~F.col("excluded"))
    resolved = (principals.resolve(kept, lake.t.directory_entries).join(polls, "poll_id")
                .withColumnRenamed("polled_at", "seen_at"))
    return principals.cache_upsert(cache, resolved)
