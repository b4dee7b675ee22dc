"""The derived frames that many jobs share, built once per job from one folder of tables."""

from __future__ import annotations

from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeacl.functions.text import comma_list
from lakeacl.functions.urls import DEFAULT_BASE_URL
from lakeacl.operators import acls, catalog, grants, policies, principals, widespread
from lakeacl.operators.catalog import KEY
from lakeacl.session import materialize
from lakeacl.sources.tables import Tables


class Lake:
    """Lazily built DataFrames over the tables of one folder.

    Nothing is computed here; each property is a logical plan that Catalyst optimises
    together with whatever the job does with it.
    """

    def __init__(self, spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL):
        self.spark = spark
        self.folder = folder
        self.base_url = base_url
        self.t = Tables(spark, folder)

    @lru_cache(maxsize=None)
    def staged(self, poll_rank: int | None = 1) -> DataFrame:
        return policies.stage(self.t.policy_sources, self.t.policy_pages, poll_rank)

    @lru_cache(maxsize=None)
    def current(self, poll_rank: int | None = 1, key: tuple[str, ...] = tuple(KEY)) -> DataFrame:
        """The current policies with their database lists as written, names and patterns alike."""
        return materialize(policies.kept(self.staged(poll_rank), self.t.hive_dbs, self.t.exclusion_rules, list(key)))

    @lru_cache(maxsize=None)
    def policies(self, poll_rank: int | None = 1, key: tuple[str, ...] = tuple(KEY)) -> DataFrame:
        return materialize(policies.ingest(self.current(poll_rank, key), self.t.hive_dbs))

    @lru_cache(maxsize=None)
    def groups(self, poll_rank: int | None = 1, key: tuple[str, ...] = tuple(KEY)) -> tuple[DataFrame, DataFrame]:
        """``key, group`` of each policy, and the ``db_list, tables, table_type`` that the policies of each group share."""
        cols = ["db_list", "tables", "table_type"]
        mode = F.when(F.col("table_type") == "Exclusion", "Exclusion").otherwise("Inclusion")
        return acls.numbered(self.current(poll_rank, key).withColumn("table_type", mode).select(*key, *cols).distinct(), cols)

    @lru_cache(maxsize=None)
    def extents(self, poll_rank: int | None = 1, key: tuple[str, ...] = tuple(KEY)) -> tuple[DataFrame, DataFrame]:
        """``key, group`` of each policy, and the places of each group as ``table_scope`` gives them.

        Policies with the same databases and tables form a group. ``wide`` groups have a database
        pattern; there may be as many places in each as in the whole metastore.
        """
        members, groups = self.groups(poll_rank, key)
        named = catalog.with_databases(groups, self.t.hive_dbs).withColumn("wide", F.exists(comma_list("db_list"), lambda x: x.endswith("*")))
        places = catalog.table_scope(named, self.t.hive_dbs, self.t.hive_tbls, self.t.hive_sds, self.base_url, ["group", "wide"])
        return materialize(members), materialize(places)

    @lru_cache(maxsize=None)
    def scope(self, poll_rank: int | None = 1, key: tuple[str, ...] = tuple(KEY)) -> DataFrame:
        members, places = self.extents(poll_rank, key)
        return members.join(places, "group").groupBy(*key, "url").agg(F.min("level").alias("level"), F.min("db_name").alias("db_name"))

    @lru_cache(maxsize=None)
    def named(self, poll_rank: int | None = 1, key: tuple[str, ...] = tuple(KEY)) -> DataFrame:
        """Principals and accesses of each enabled policy, apart from its places."""
        return materialize(grants.named_accesses(self.current(poll_rank, key), list(key)))

    def grants(self, poll_rank: int | None = 1, key: tuple[str, ...] = tuple(KEY)) -> DataFrame:
        return grants.snapshot(self.named(poll_rank, key), self.scope(poll_rank, key), list(key))

    @lru_cache(maxsize=None)
    def granting(self, poll_rank: int | None = 1, key: tuple[str, ...] = tuple(KEY)) -> DataFrame:
        """The rows of ``named`` whose policies have a place: who is granted something somewhere."""
        members, groups = self.groups(poll_rank, key)
        placed = materialize(members.join(catalog.with_places(groups, self.t.hive_dbs, self.t.hive_tbls, self.t.hive_sds, self.base_url), "group"))
        return self.named(poll_rank, key).join(placed, list(key), "left_semi")

    @lru_cache(maxsize=None)
    def items(self, poll_rank: int | None = 1) -> DataFrame:
        return principals.items(self.current(poll_rank))

    @cached_property
    def held(self) -> DataFrame:
        """The letters that each policy gives its principals, apart from its places."""
        return materialize(grants.letters_given(self.named(), self.t.exclusion_rules, self.t.directory_entries, self.t.perm_rules))

    @cached_property
    def rgrants(self) -> DataFrame:
        """Grants kept by the exclusions, resolved to oids, with letter masks."""
        return materialize(self.held.join(self.scope().select(*KEY, "url"), KEY))

    def rgrants_for(self, targets: DataFrame, below: bool = False) -> DataFrame:
        """The rows of ``rgrants`` that matter to ``targets`` (``url, principal_type, oid``).

        These are grants to the same principal at the url or above it, and with ``below`` also below it;
        others may be among them. A policy on a database pattern has a place in each database, so its
        grants are placed for the targets only. With ``below``, policies of the same places count as
        one, which has the smallest id.
        """
        members, places = self.extents()
        held = self.held.join(members, KEY)
        if below:
            held = grants.given_together(held, ["group"])
        near = grants.near(targets, held, places.where("wide"), below)
        return materialize(held.join(places.where("not wide").select("group", "url"), "group").unionByName(near).drop("group"))

    @cached_property
    def effective(self) -> DataFrame:
        members, places = self.extents()
        held = materialize(grants.given_together(self.held.join(members, KEY), ["group"]))
        return widespread.effective_access(held, places, self.t.directory_entries)

    @cached_property
    def folded(self) -> DataFrame:
        return grants.fold(self.items(), self.t.perm_rules)

    @cached_property
    def item_principals(self) -> DataFrame:
        return grants.resolved_item_principals(self.items(), self.t.exclusion_rules, self.t.directory_entries)

    @cached_property
    def aces(self) -> DataFrame:
        return grants.ace_build(self.items(), self.folded, self.item_principals)

    def kept_names(self) -> DataFrame:
        """Distinct (principal_type, principal) of the grants that no exclusion rule removes."""
        g = self.granting().select("principal_type", "principal").distinct()
        return principals.mark_excluded(g, self.t.exclusion_rules).where(~F.col("excluded")).drop("excluded")
