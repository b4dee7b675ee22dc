"""Grant operators: the grant snapshot, permission folding, entry text and the rule of maximum.

The rule of maximum gives a principal, at a URL, the union of the letters of every grant
at that URL or above it. The ancestor relation is an equality join between each URL's
exploded ancestors and the grant URLs, pre-aggregated per (URL, principal) so the join
carries one row per distinct grant location and principal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.functions.acl import letter_mask, rwx
from lakeacl.functions.urls import ancestors, strict_ancestors
from lakeacl.operators.catalog import KEY
from lakeacl.operators.principals import item_principals, items, mark_excluded, resolve
from lakeacl.session import materialize


def user_first() -> F.Column:
    """Sort rank putting users before groups."""
    return F.when(F.col("principal_type") == "user", 0).otherwise(1)


def named_accesses(policies: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Distinct (key, principal_type, principal, access) of enabled policies, apart from their places.

    Users and groups pair with the accesses of the same permission item only.
    """
    it = items(policies.where(F.col("is_enabled")), key).withColumn(
        "perms", F.transform("perms", lambda p: F.lower(p)))
    return (item_principals(it, key, carry=("perms",))
            .select(*key, "principal_type", "principal", F.explode("perms").alias("access")).distinct())


def snapshot(named: DataFrame, scope: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Distinct (key, url, principal_type, principal, access) from the rows of ``named_accesses``.

    Neither side repeats a row and ``scope`` has each URL of a policy once, so the result, which a
    policy on all databases makes very long, needs no removal of repeats.
    """
    return named.join(scope.select(*key, "url"), key).select(*key, "url", "principal_type", "principal", "access")


def access_masks(perm_rules: DataFrame) -> DataFrame:
    """(access, mask) from the mapping table; accesses are lower-cased and trimmed."""
    return (perm_rules.select(F.lower(F.trim("access_name")).alias("access"),
                              letter_mask("acl_letter").alias("bit"))
            .groupBy("access").agg(F.bit_or("bit").alias("mask")))


def with_mask(rows: DataFrame, perm_rules: DataFrame, access_col: str = "access") -> DataFrame:
    """Adds ``mask`` for each row's access; unmapped accesses give 0.

    The mapping has one row per access name, so Spark's size check broadcasts it.
    """
    m = access_masks(perm_rules)
    j = rows.join(m, F.lower(F.trim(rows[access_col])) == m["access"], "left")
    return j.select(rows["*"], F.coalesce(m["mask"], F.lit(0)).alias("mask"))


def fold(item_rows: DataFrame, perm_rules: DataFrame, add_execute: bool = False, key: list[str] = KEY) -> DataFrame:
    """Three-letter permission of each item from its accesses; '---' when none maps."""
    acc = item_rows.select(*key, "item", F.explode("perms").alias("access"))
    masks = with_mask(acc, perm_rules).groupBy(*key, "item").agg(F.bit_or("mask").alias("m"))
    j = item_rows.select(*key, "item").join(masks, [*key, "item"], "left")
    m = F.coalesce("m", F.lit(0))
    if add_execute:
        m = m.bitwiseOR(F.lit(1))
    return j.select(*key, "item", rwx(m).alias("rwx"))


def resolved_item_principals(item_rows: DataFrame, exclusions: DataFrame, directory: DataFrame,
                             key: list[str] = KEY) -> DataFrame:
    """Distinct (key, item, principal_type, oid) kept by the exclusions and resolved."""
    p = mark_excluded(item_principals(item_rows, key), exclusions).where(~F.col("excluded"))
    return resolve(p, directory).where(F.col("oid").isNotNull()).select(*key, "item", "principal_type",
                                                                          "oid").distinct()


def ace_build(item_rows: DataFrame, folded: DataFrame, principals: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Access-control entry text of each item: users before groups, each by oid.

    ``acentry_modify`` is ``type:oid:rwx,default:type:oid:rwx`` per principal and
    ``acentry_remove`` the same without the permission; both empty without principals.
    """
    agg = principals.groupBy(*key, "item").agg(
        F.sort_array(F.collect_list(F.struct(user_first().alias("o"), "principal_type", "oid"))).alias("ps"))
    j = folded.join(agg, [*key, "item"], "left")
    ps = F.coalesce("ps", F.array())

    def text(with_perm: bool):
        def one(p):
            core = F.concat(p["principal_type"], F.lit(":"), p["oid"])
            if with_perm:
                core = F.concat(core, F.lit(":"), F.col("rwx"))
            return F.concat(core, F.lit(",default:"), core)
        return F.array_join(F.transform(ps, one), ",")

    return j.select(*key, "item", "rwx", text(True).alias("acentry_modify"), text(False).alias("acentry_remove"))


def resolved_grants(grants: DataFrame, exclusions: DataFrame, directory: DataFrame, perm_rules: DataFrame,
                    key: list[str] = KEY) -> DataFrame:
    """Grant rows kept by the exclusions, resolved to oids, with the access's letter mask."""
    kept = mark_excluded(grants, exclusions).where(~F.col("excluded"))
    names = kept.select("principal_type", "principal").distinct()
    oids = resolve(names, directory).where(F.col("oid").isNotNull())
    r = kept.join(oids, ["principal_type", "principal"])
    return with_mask(r, perm_rules).select(*key, "url", "principal_type", "oid", "mask")


def letters_given(named: DataFrame, exclusions: DataFrame, directory: DataFrame, perm_rules: DataFrame,
                  key: list[str] = KEY) -> DataFrame:
    """``key, principal_type, oid, mask``: the letters that each policy gives its principals.

    Names are resolved once for each policy, before its grants spread over its places.
    """
    held = resolved_grants(named.withColumn("url", F.lit("")), exclusions, directory, perm_rules, key)
    return held.groupBy(*key, "principal_type", "oid").agg(F.bit_or("mask").alias("mask"))


def given_together(held: DataFrame, key: list[str]) -> DataFrame:
    """Union of letters and smallest policy id per principal and ``key``."""
    return held.groupBy(*key, "principal_type", "oid").agg(F.bit_or("mask").alias("mask"), F.min("id").alias("id"))


def near(targets: DataFrame, held: DataFrame, places: DataFrame, below: bool = False) -> DataFrame:
    """``held`` with the ``url`` of each place at or above a target of the same principal, and with ``below`` also below one.

    ``held`` gives principals their letters by ``group``, and ``places`` has the urls of each group. Groups
    are looked up once for each target url, so no row is formed for a principal and a place far from its targets.
    """
    who = ["principal_type", "oid"]
    wanted, at = materialize(targets.select("url", *who).distinct()), places.select("group", F.col("url").alias("place"))
    urls = wanted.select("url").distinct()
    found = urls.select("url", F.explode(ancestors("url")).alias("place")).join(at, "place").select("url", "group", "place")
    if below:
        under = at.select(F.explode(strict_ancestors("place")).alias("url"), "group", "place")
        found = found.unionByName(under.join(urls, "url", "left_semi"))
    found = materialize(found)
    named = (wanted.join(found.select("url", "group").distinct(), "url")
             .join(held.select("group", *who), ["group", *who], "left_semi"))
    placed = named.join(found, ["url", "group"]).select("group", *who, F.col("place").alias("url")).distinct()
    return held.join(placed, ["group", *who])


def grants_by_location(rgrants: DataFrame) -> DataFrame:
    """Union of letters and smallest policy id per (url, principal_type, oid)."""
    return rgrants.groupBy("url", "principal_type", "oid").agg(F.bit_or("mask").alias("mask"),
                                                               F.min("id").alias("min_id"))


def at_granted_places(targets: DataFrame, rgrants: DataFrame) -> DataFrame:
    """``targets`` with each place at or above their ``url`` (``anc``) where anybody is granted anything.

    These places are looked up once for each URL, so principals don't multiply the folders that no policy names.
    """
    places = rgrants.select(F.col("url").alias("anc")).distinct()
    above = (targets.select("url").distinct().select("url", F.explode(ancestors("url")).alias("anc"))
             .join(places, "anc", "left_semi"))
    return targets.join(above, "url")


def inherited(targets: DataFrame, rgrants: DataFrame) -> DataFrame:
    """For (url, principal_type, oid) targets: letters and smallest id of grants at or above."""
    g = grants_by_location(rgrants).withColumnRenamed("url", "anc")
    t = at_granted_places(targets.select("url", "principal_type", "oid"), rgrants)
    return (t.join(g, ["anc", "principal_type", "oid"])
            .groupBy("url", "principal_type", "oid")
            .agg(F.bit_or("mask").alias("mask"), F.min("min_id").alias("min_policy_id")))


def policy_counts(targets: DataFrame, rgrants: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Distinct policies granting each (url, principal_type, oid) target at or above it."""
    g = (rgrants.select(F.col("url").alias("anc"), "principal_type", "oid", *key).distinct())
    t = at_granted_places(targets.select("url", "principal_type", "oid"), rgrants)
    return (t.join(g, ["anc", "principal_type", "oid"]).groupBy("url", "principal_type", "oid")
            .agg(F.count_distinct(*key).alias("n_policies")))
