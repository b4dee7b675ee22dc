"""Principal operators: exclusions, name to object-id resolution and the identity cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.functions.text import names
from lakeacl.operators.catalog import KEY

# Exclusion rule types for users and groups, and the principal type each applies to.
RULE_TYPES = {"U": "user", "G": "group"}


def excluded_principals(exclusions: DataFrame) -> DataFrame:
    """(principal_type, lower-cased name) of every user and group exclusion rule."""
    t = F.upper(F.trim("type"))
    return (exclusions.where(t.isin(*RULE_TYPES))
            .select(F.when(t == "U", "user").otherwise("group").alias("principal_type"),
                    F.lower(F.trim("identifier")).alias("lname")).distinct())


def items(policies: DataFrame, key: list[str] = KEY) -> DataFrame:
    """One row per permission item (0-based position) with trimmed users, groups and accesses."""
    return policies.select(*key, F.posexplode("perm_map_list").alias("item", "it")).select(
        *key, "item", names(F.col("it.user_list")).alias("users"), names(F.col("it.group_list")).alias("groups"),
        names(F.col("it.perm_list")).alias("perms"))


def item_principals(item_rows: DataFrame, key: list[str] = KEY, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (item, principal_type, principal) named in an item, plus ``carry`` columns."""
    both = F.concat(F.transform("users", lambda n: F.struct(F.lit("user").alias("principal_type"), n.alias("principal"))),
                    F.transform("groups", lambda n: F.struct(F.lit("group").alias("principal_type"),
                                                             n.alias("principal"))))
    return item_rows.select(*key, "item", *carry, F.inline(both))


def mark_excluded(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Adds ``excluded``: an exclusion rule of the same type names the principal, ignoring case.

    The rule table is configuration and normally tiny; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles both sides otherwise.
    """
    rules = excluded_principals(exclusions).withColumn("excluded", F.lit(True))
    j = rows.join(rules, (rows["principal_type"] == rules["principal_type"])
                  & (F.lower(rows["principal"]) == rules["lname"]), "left")
    return j.select(rows["*"], F.coalesce(rules["excluded"], F.lit(False)).alias("excluded"))


def exclusion(item_rows: DataFrame, exclusions: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Who stayed and who went in each permission item."""
    marked = mark_excluded(item_principals(item_rows, key), exclusions)
    agg = marked.groupBy(*key, "item").agg(
        F.sort_array(F.collect_set(F.when(~F.col("excluded") & (F.col("principal_type") == "user"),
                                          F.col("principal")))).alias("k_users"),
        F.sort_array(F.collect_set(F.when(~F.col("excluded") & (F.col("principal_type") == "group"),
                                          F.col("principal")))).alias("k_groups"),
        F.sort_array(F.collect_set(F.when(F.col("excluded"), F.col("principal")))).alias("k_excluded"),
        F.count(F.lit(1)).alias("n_named"))
    empty = F.array().cast("array<string>")
    j = item_rows.select(*key, "item").join(agg, [*key, "item"], "left")
    return j.select(*key, "item", F.coalesce("k_users", empty).alias("users"),
                    F.coalesce("k_groups", empty).alias("groups"),
                    F.coalesce("k_excluded", empty).alias("excluded"),
                    ((F.coalesce("n_named", F.lit(0)) > 0)
                     & (F.coalesce(F.size("k_users"), F.lit(0)) + F.coalesce(F.size("k_groups"), F.lit(0)) == 0))
                    .alias("all_excluded"))


def directory_keys(directory: DataFrame, match: str = "exact") -> DataFrame:
    """Lookup keys of directory users and groups: (principal_type, key) to the smallest oid.

    Users match on their trimmed login name or its part before the first '@'; groups on
    their trimmed display name; all ignoring case. ``match="prefix"`` also adds every
    prefix of a name, for directories whose names carry suffixes.
    """
    d = directory.where(F.col("principal_type").isin("user", "group")).select(
        "principal_type", "oid", F.lower(F.trim("name")).alias("lname"))
    keys = F.when(F.col("principal_type") == "user",
                  F.array_distinct(F.array("lname", F.substring_index("lname", "@", 1)))
                  ).otherwise(F.array("lname"))
    if match == "prefix":
        keys = F.transform(F.sequence(F.lit(1), F.length("lname")), lambda n: F.call_function("substring", F.col("lname"), F.lit(1), n))
    return (d.select("principal_type", "oid", F.explode(keys).alias("key"))
            .groupBy("principal_type", "key").agg(F.min("oid").alias("oid")))


def resolve(principals: DataFrame, directory: DataFrame, match: str = "exact") -> DataFrame:
    """Adds ``oid`` to rows with ``principal_type`` and ``principal``; null when nothing matches."""
    k = directory_keys(directory, match)
    j = principals.join(k, (principals["principal_type"] == k["principal_type"])
                        & (F.lower(principals["principal"]) == k["key"]), "left")
    return j.select(principals["*"], k["oid"])


def principal_names(directory: DataFrame) -> DataFrame:
    """Trimmed directory name of each oid (the smallest if several)."""
    return directory.groupBy("oid").agg(F.min(F.trim("name")).alias("principal"))


def cache_upsert(cache: DataFrame | None, resolved: DataFrame) -> DataFrame:
    """Upsert (principal_type, lower-cased trimmed name) to oid; entries are never deleted.

    ``resolved`` holds ``principal_type, principal, oid, seen_at``; for a name resolved
    more than once the newest ``seen_at`` wins, and it replaces the cached oid.
    """
    fresh = (resolved.where(F.col("oid").isNotNull())
             .select("principal_type", F.lower(F.trim("principal")).alias("name"), "oid", "seen_at")
             .groupBy("principal_type", "name")
             .agg(F.max_by("oid", F.struct("seen_at", "oid")).alias("new_oid")))
    if cache is None:
        return fresh.select("principal_type", "name", F.col("new_oid").alias("oid"))
    j = cache.select("principal_type", "name", "oid").join(fresh, ["principal_type", "name"], "full")
    return j.select("principal_type", "name", F.coalesce("new_oid", "oid").alias("oid"))
