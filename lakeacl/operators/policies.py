"""Policy operators: landed pages to the current, resolved policy table, and its changes.

The policy key is (repository_name, id): ids are unique only within a repository. Jobs
that track one table per poll add ``poll_id`` to the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeacl.functions.text import clean
from lakeacl.operators.catalog import KEY, database_lists, known_lists, with_databases

PAGE_KEY = ["poll_id", "repository_name", "id"]
TEXT_COLS = ["policy_name", "repository_type", "databases", "tables", "table_type"]


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """Rows repeated by overlapping pages are copies; keep one per (poll, repository, id)."""
    return pages.dropDuplicates(PAGE_KEY)


def page_flatten(pages: DataFrame) -> DataFrame:
    """One row per policy per poll with counts of items, users and groups and the accesses."""
    items = F.coalesce(F.col("perm_map_list"), F.array())

    def total(field):
        return F.aggregate(items, F.lit(0), lambda acc, it: acc + F.coalesce(F.size(it[field]), F.lit(0)))

    perms = F.flatten(F.transform(items, lambda it: F.coalesce(it["perm_list"], F.array().cast("array<string>"))))
    return dedupe_pages(pages).select(
        *PAGE_KEY, "policy_name", "repository_type", "databases", "tables", "table_type", "is_enabled",
        "is_recursive", F.size(items).alias("n_items"), total("user_list").alias("n_users"),
        total("group_list").alias("n_groups"),
        F.array_sort(F.array_distinct(F.filter(perms, lambda x: x.isNotNull()))).alias("perms"))


def is_hive_policy() -> F.Column:
    """Hive policies that name their tables and at least one database."""
    return ((F.lower(F.trim("repository_type")) == "hive") & F.col("tables").isNotNull()
            & F.col("databases").isNotNull() & (F.trim("databases") != ""))


def hive_filter(pages: DataFrame) -> DataFrame:
    return dedupe_pages(pages.where(is_hive_policy()))


def normalize(pages: DataFrame) -> DataFrame:
    """Staging shape: trimmed text with explicit nulls, a service type and a textual status."""
    return dedupe_pages(pages).select(
        *PAGE_KEY, clean("policy_name").alias("name"), clean("databases").alias("databases"),
        clean("tables").alias("tables"), clean("table_type").alias("table_type"),
        F.lower(F.trim("repository_type")).alias("service_type"),
        F.when(F.col("is_enabled"), "Enabled").when(~F.col("is_enabled"), "Disabled").alias("status"))


def content_checksum() -> F.Column:
    """SHA-1 of a policy's content: trimmed text, flags and the permission items in order.

    The content is serialised with ``to_json`` keeping null fields, so equal content gives
    equal digests and a null never equals an empty value.
    """
    content = F.struct(*[F.trim(c).alias(c) for c in TEXT_COLS], "is_enabled", "is_recursive", "perm_map_list")
    return F.sha1(F.to_json(content, {"ignoreNullFields": "false"}))


def checksum(pages: DataFrame) -> DataFrame:
    return dedupe_pages(pages).select(*PAGE_KEY, content_checksum().alias("checksum"))


def live_sources(sources: DataFrame) -> DataFrame:
    return sources.where(F.lower(F.trim("status")) == "live").select("source_id")


def stage(sources: DataFrame, pages: DataFrame, poll_rank: int | None = 1) -> DataFrame:
    """Page rows of live sources, from each source's ``poll_rank``-th newest poll.

    ``poll_rank=None`` keeps every poll of the live sources. The poll ranking runs over
    the distinct polls only, which are few, and is joined back by poll id.
    """
    live = live_sources(sources)
    p = pages.join(live, "source_id", "left_semi")
    if poll_rank is not None:
        polls = p.select("source_id", "poll_id", "polled_at").distinct()
        w = Window.partitionBy("source_id").orderBy(F.col("polled_at").desc())
        chosen = polls.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") == poll_rank)
        p = p.join(chosen.select("poll_id"), "poll_id", "left_semi")
    return dedupe_pages(p)


def excluded_policy_names(exclusions: DataFrame) -> DataFrame:
    return (exclusions.where(F.upper(F.trim("type")) == "P")
            .select(F.trim("identifier").alias("policy_name")).distinct())


def kept(staged: DataFrame, dbs: DataFrame, exclusions: DataFrame, key: list[str] = KEY) -> DataFrame:
    """The current hive policies of the staged polls, with their ``db_list``.

    Keeps hive policies naming tables and databases, trims text, drops excluded policy
    names and ``information_schema``, and policies whose database list (``*``, ``x*`` or
    literal names, ignoring case) resolves to no known name. Carries the page's permission
    items for the grant jobs.
    """
    p = (staged.where(is_hive_policy())
         .select(*dict.fromkeys([*key, "source_id", "poll_id", "polled_at"]),
                 *[F.trim(c).alias(c) for c in TEXT_COLS if c not in key],
                 "is_enabled", "is_recursive", "perm_map_list")
         .join(excluded_policy_names(exclusions), "policy_name", "left_anti")
         .where(F.lower("databases") != "information_schema"))
    lists = database_lists(p, key)
    known = known_lists(lists, dbs)
    return p.join(lists.join(known, "db_list", "left_semi"), key)


def ingest(current: DataFrame, dbs: DataFrame) -> DataFrame:
    """The policies that ``kept`` gives, with their resolved database names and number of items."""
    return with_databases(current, dbs).drop("db_list").withColumn("n_items", F.coalesce(F.size("perm_map_list"), F.lit(0)))


INGEST_COLUMNS = ["repository_name", "id", "policy_name", "is_enabled", "databases", "tables", "table_type",
                  "db_names", "n_items"]


def exclusion_reasons(staged: DataFrame, dbs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Why each staged hive policy is dropped before the merge, or null if it is kept."""
    p = (staged.where(is_hive_policy())
         .select(*KEY, F.trim("policy_name").alias("name"), F.trim("databases").alias("databases")))
    names = excluded_policy_names(exclusions).select(F.col("policy_name").alias("name"), F.lit(True).alias("x"))
    lists = database_lists(p)
    known = known_lists(lists, dbs)
    resolved = lists.join(known, "db_list", "left_semi").select(*KEY, F.lit(True).alias("r"))
    j = p.join(names, "name", "left").join(resolved, KEY, "left")
    return j.select(*KEY, "name",
                    F.when(F.lower("databases") == "information_schema", "information_schema")
                    .when(F.col("x"), "excluded_name")
                    .when(F.col("r").isNull(), "no_paths").alias("dropped_by"))


def merge_actions(old: DataFrame, new: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Insert, delete, update or same for every key of the old or new policy table.

    Content is compared by checksum. When the new table is empty nothing is deleted and
    every old key is 'same' (an empty poll must not wipe the policy table).
    """
    o = old.select(*key, content_checksum().alias("old_sum"))
    n = new.select(*key, content_checksum().alias("new_sum"))
    new_rows = new.select(F.count(F.lit(1))).scalar()
    j = o.join(n, key, "full")
    action = (F.when(new_rows == 0, "same")
              .when(F.col("old_sum").isNull(), "insert")
              .when(F.col("new_sum").isNull(), "delete")
              .when(F.col("old_sum") != F.col("new_sum"), "update")
              .otherwise("same"))
    return j.select(*key, action.alias("action")).where(F.col("action").isNotNull())


IMAGE_COLUMNS = ["policy_name", "is_enabled", "databases", "tables", "table_type"]


def change_feed(old: DataFrame, new: DataFrame, version: int = 1, key: list[str] = KEY,
                columns: list[str] = IMAGE_COLUMNS) -> DataFrame:
    """Delete (op 1), insert (op 2) and before/after (ops 3, 4) images between two tables."""
    actions = merge_actions(old, new, key).where(F.col("action") != "same")
    o = old.select(*key, *[F.col(c).alias("o_" + c) for c in columns])
    n = new.select(*key, *[F.col(c).alias("n_" + c) for c in columns])
    j = actions.join(o, key, "left").join(n, key, "left")

    def image(op, side):
        return F.struct(F.lit(op).alias("op"), *[F.col(side + c).alias(c) for c in columns])

    images = (F.when(F.col("action") == "delete", F.array(image(1, "o_")))
              .when(F.col("action") == "insert", F.array(image(2, "n_")))
              .otherwise(F.array(image(3, "o_"), image(4, "n_"))))
    return (j.select(*key, F.inline(images))
            .select(F.lit(version).cast("bigint").alias("version"), *key, "op", *columns))
