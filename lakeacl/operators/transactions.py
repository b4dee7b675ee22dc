"""Transaction operators: policy changes to typed ACL work requests and ledger rows.

A request is (policy, item, url, trans_type, trans_mode). Revokes use the before image's
targets and items, grants the after image's, each through the table-scope expansion.
Type numbers: 1 new policy, 2 deleted policy, 3 enabled, 4 disabled, 5 principal removed,
6 principal added, 7 access removed, 8 access added, 9 path removed, 10 path added,
11 resync, 14 table mode flip, 15-18 table list change, 19-20 database listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.functions.text import path_list
from lakeacl.functions.urls import DEFAULT_BASE_URL, ancestors, rewrite_location
from lakeacl.operators.catalog import KEY, table_scope
from lakeacl.operators.changes import diff, image_items
from lakeacl.session import materialize

RECURSIVE = "setAccessControlRecursive"
SINGLE = "setAccessControl"
EMPTY = "array<string>"


def mode_of(table_type) -> F.Column:
    tt = F.trim(F.col(table_type)) if isinstance(table_type, str) else table_type
    return F.when(tt == "Exclusion", "Exclusion").otherwise("Inclusion")


def image_scope_input(net: DataFrame, side: str, key: list[str] = KEY) -> DataFrame:
    """Table-scope input of one image: database names from its list text, tables and type."""
    return net.select(*key, F.transform(path_list(f"{side}_db_names"), lambda x: F.lower(x)).alias("db_names"),
                      F.trim(f"{side}_tables").alias("tables"), F.trim(f"{side}_table_type").alias("table_type"))


class Catalog:
    """The metastore tables and lake root used to expand table scopes."""

    def __init__(self, dbs: DataFrame, tbls: DataFrame, sds: DataFrame, base_url: str = DEFAULT_BASE_URL):
        self.dbs, self.tbls, self.sds, self.base_url = dbs, tbls, sds, base_url

    def scope(self, requests: DataFrame, key: list[str] = KEY) -> DataFrame:
        return table_scope(requests, self.dbs, self.tbls, self.sds, self.base_url, key)


class Images:
    """Net images with each side's targets and items, computed once and shared.

    Every request type reads the same before and after targets and items, so they are
    written to the checkpoint folder once instead of being recomputed per type.
    """

    def __init__(self, net: DataFrame, cat: Catalog):
        self.net, self.cat = net, cat
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def targets(self, side: str) -> DataFrame:
        key = ("targets", side)
        if key not in self._cache:
            self._cache[key] = materialize(self.cat.scope(image_scope_input(self.net, side)).select(*KEY, "url"))
        return self._cache[key]

    def items(self, side: str) -> DataFrame:
        key = ("items", side)
        if key not in self._cache:
            self._cache[key] = materialize(image_items(self.net, side))
        return self._cache[key]


def _expand(policies: DataFrame, img: Images, side: str, trans_type: int, mode: str) -> DataFrame:
    """Requests for every item and target of one image of the given policies."""
    it = img.items(side).select(*KEY, "item").join(policies.select(*KEY), KEY, "left_semi")
    return (it.join(img.targets(side), KEY)
            .select(*KEY, "item", "url", F.lit(trans_type).alias("trans_type"), F.lit(mode).alias("trans_mode"),
                    F.lit(RECURSIVE).alias("trans_action")))


def new_policy(img: Images) -> DataFrame:
    """Type 1: every item and target of inserted enabled policies."""
    p = img.net.where((F.col("kind") == "insert") & F.col("after_enabled"))
    return _expand(p, img, "after", 1, "modify")


def deleted_policy(img: Images) -> DataFrame:
    """Type 2: every item and old target of deleted policies that were enabled."""
    p = img.net.where((F.col("kind") == "delete") & F.col("before_enabled"))
    return _expand(p, img, "before", 2, "remove")


def status_change(img: Images) -> DataFrame:
    """Type 3 grants on enable (after image), type 4 revokes on disable (before image)."""
    flip = img.net.where((F.col("kind") == "update") & (F.col("before_enabled") != F.col("after_enabled")))
    on = flip.where(F.col("after_enabled"))
    off = flip.where(~F.col("after_enabled"))
    return _expand(on, img, "after", 3, "modify").unionByName(_expand(off, img, "before", 4, "remove"))


def _stable(net: DataFrame) -> DataFrame:
    """Updated policies enabled in both images; only these yield finer-grained changes."""
    return net.where((F.col("kind") == "update") & F.col("before_enabled") & F.col("after_enabled"))


def _principals(kind: str) -> F.Column:
    return F.concat(
        F.transform(f"users_{kind}", lambda x: F.struct(F.lit("user").alias("principal_type"), x.alias("principal"))),
        F.transform(f"groups_{kind}", lambda x: F.struct(F.lit("group").alias("principal_type"), x.alias("principal"))))


def principal_change(img: Images) -> DataFrame:
    """Type 5 removes dropped principals on the old scope; type 6 grants added ones on the new."""
    d = diff(_stable(img.net))
    after_items = img.items("after").select(*KEY, "item", F.array_sort(F.array_distinct("perms")).alias("acc"))
    removed = (d.select(*KEY, "item", F.inline(_principals("removed")))
               .join(img.targets("before"), KEY)
               .select(*KEY, "item", "url", F.lit(5).alias("trans_type"), "principal_type", "principal",
                       F.lit("remove").alias("trans_mode"), F.array().cast(EMPTY).alias("access")))
    added = (d.select(*KEY, "item", F.inline(_principals("added")))
             .join(img.targets("after"), KEY)
             .join(after_items, [*KEY, "item"], "left")
             .select(*KEY, "item", "url", F.lit(6).alias("trans_type"), "principal_type", "principal",
                     F.lit("modify").alias("trans_mode"), F.coalesce("acc", F.array().cast(EMPTY)).alias("access")))
    return removed.unionByName(added)


def access_change(img: Images) -> DataFrame:
    """Types 7 and 8: re-grant the item's whole new permission to all its current principals."""
    d = diff(_stable(img.net))
    types = F.filter(F.array(F.when(F.size("perms_removed") > 0, F.lit(7)),
                             F.when(F.size("perms_added") > 0, F.lit(8))), lambda x: x.isNotNull())
    after_items = img.items("after").select(
        *KEY, "item", F.array_sort(F.array_distinct("users")).alias("users"),
        F.array_sort(F.array_distinct("groups")).alias("groups"),
        F.array_sort(F.array_distinct("perms")).alias("access"))
    empty = F.array().cast(EMPTY)
    return (d.select(*KEY, "item", F.explode(types).alias("trans_type"))
            .join(img.targets("after"), KEY)
            .join(after_items, [*KEY, "item"], "left")
            .select(*KEY, "item", "url", "trans_type", F.lit("modify").alias("trans_mode"),
                    F.coalesce("users", empty).alias("users"), F.coalesce("groups", empty).alias("groups"),
                    F.coalesce("access", empty).alias("access")))


def path_change(img: Images) -> DataFrame:
    """Types 9 and 10 when the databases moved and the table scope did not."""
    keys = (_stable(img.net).where(F.col("before_tables").eqNullSafe(F.col("after_tables"))
                                   & F.col("before_table_type").eqNullSafe(F.col("after_table_type")))
            .select(*KEY))
    b = img.targets("before").join(keys, KEY, "left_semi")
    a = img.targets("after").join(keys, KEY, "left_semi")
    gone = b.join(a, [*KEY, "url"], "left_anti").join(img.items("before").select(*KEY, "item"), KEY)
    new = a.join(b, [*KEY, "url"], "left_anti").join(img.items("after").select(*KEY, "item"), KEY)
    return (gone.select(*KEY, "item", "url", F.lit(9).alias("trans_type"), F.lit("remove").alias("trans_mode"))
            .unionByName(new.select(*KEY, "item", "url", F.lit(10).alias("trans_type"),
                                    F.lit("modify").alias("trans_mode"))))


def table_mode_flip(img: Images) -> DataFrame:
    """Type 14: Inclusion and Exclusion swapped; revoke the old scope, grant the new one."""
    st = _stable(img.net).where(mode_of("before_table_type") != mode_of("after_table_type"))
    return (_expand(st, img, "before", 14, "remove").unionByName(_expand(st, img, "after", 14, "modify"))
            .select(*KEY, "item", "url", "trans_mode", "trans_type"))


def _relisted(net: DataFrame) -> DataFrame:
    """Updated policies with another table list in the same ``mode``; ``moved`` if their databases changed too."""
    return (_stable(net).where((mode_of("before_table_type") == mode_of("after_table_type"))
                               & ~F.col("before_tables").eqNullSafe(F.col("after_tables")))
            .withColumn("mode", mode_of("after_table_type"))
            .withColumn("moved", ~F.array_sort(path_list("before_db_names")).eqNullSafe(
                F.array_sort(path_list("after_db_names")))))


def outlying_tables(img: Images) -> DataFrame:
    """Type 18 removes for tables outside their database's folder when a table list becomes ``*``.

    ``*`` stands for the database folders, so work on these does not reach a table stored
    elsewhere, which would keep the access that the list gave it.
    """
    widened = _relisted(img.net).where(~F.col("moved") & F.trim("after_tables").startswith("*")).select(*KEY)
    before = img.targets("before").join(widened, KEY, "left_semi").where("url is not null")
    folders = img.cat.scope(image_scope_input(img.net.join(widened, KEY, "left_semi"), "after")
                            .withColumn("table_type", F.lit("Inclusion"))).select(*KEY, F.col("url").alias("folder"))
    inside = (before.withColumn("folder", F.explode(ancestors("url"))).join(folders, [*KEY, "folder"], "left_semi")
              .select(*KEY, "url"))
    return (before.join(inside, [*KEY, "url"], "left_anti").join(img.items("before").select(*KEY, "item"), KEY)
            .select(*KEY, "item", "url", F.lit(18).alias("trans_type"), F.lit("remove").alias("trans_mode")).distinct())


def table_list_change(img: Images) -> DataFrame:
    """Types 15-18 when the table list changed and the Inclusion/Exclusion mode did not.

    Inclusion ``*`` to a list: 15 remove on the databases, 15 modify on the listed tables.
    Inclusion list to ``*``: 16 modify on the databases. Exclusion ``*`` to a list: 15
    modify on the unlisted tables. Exclusion list to ``*``: 17 remove on the databases.
    Between two lists: added names give 17 (modify when included, remove when excluded),
    dropped names 18 (remove when included, modify when excluded), both may occur.
    Without a list (null) nothing is included, or nothing left over by an exclusion, which is
    then like excluding ``*``.
    Each request expands through the table scope with its own database list and tables. Where
    the databases changed as well, unchanged names moved too: 18 removes what only the before
    image reaches and 17 grants what only the after image reaches.
    """
    changed = _relisted(img.net)
    moved, st = changed.where("moved"), changed.where("not moved")
    gone, new = (img.targets(a).join(moved.select(*KEY), KEY, "left_semi").join(img.targets(b), [*KEY, "url"], "left_anti")
                 .join(img.items(a).select(*KEY, "item"), KEY)
                 .select(*KEY, "item", "url", F.lit(n).alias("trans_type"), F.lit(mode).alias("trans_mode"),
                         F.lit(RECURSIVE).alias("trans_action"))
                 for a, b, n, mode in (("before", "after", 18, "remove"), ("after", "before", 17, "modify")))
    tl = {s: F.coalesce(F.transform(F.split(F.trim(f"{s}_tables"), ","), lambda x: F.trim(x)), F.array().cast(EMPTY))
          for s in ("before", "after")}
    st = st.select("*", tl["before"].alias("bl"), tl["after"].alias("al"),
                   F.transform(path_list("before_db_names"), lambda x: F.lower(x)).alias("bdb"),
                   F.transform(path_list("after_db_names"), lambda x: F.lower(x)).alias("adb"))
    incl = F.col("mode") == "Inclusion"
    bw, aw = (F.coalesce(F.get(F.col(names), 0) == "*", ~incl) for names in ("bl", "al"))
    added = F.array_join(F.array_except("al", "bl"), ",")
    dropped = F.array_join(F.array_except("bl", "al"), ",")

    def req(cond, n, mode, side, dbs, tables, ttype):
        return F.when(cond, F.struct(F.lit(n).alias("trans_type"), F.lit(mode).alias("trans_mode"),
                                     F.lit(side).alias("side"), F.col(dbs).alias("db_names"),
                                     tables.alias("tables"), F.lit(ttype).alias("table_type")))

    star = F.lit("*")
    reqs = F.filter(F.array(
        req(incl & bw & ~aw, 15, "remove", "before", "bdb", star, "Inclusion"),
        req(incl & bw & ~aw, 15, "modify", "after", "adb", F.col("after_tables"), "Inclusion"),
        req(incl & ~bw & aw, 16, "modify", "after", "adb", star, "Inclusion"),
        req(~incl & bw & ~aw, 15, "modify", "after", "adb", F.col("after_tables"), "Exclusion"),
        req(~incl & ~bw & aw, 17, "remove", "before", "bdb", star, "Inclusion"),
        req(incl & ~bw & ~aw & (F.size(F.array_except("al", "bl")) > 0), 17, "modify", "after", "adb", added,
            "Inclusion"),
        req(~incl & ~bw & ~aw & (F.size(F.array_except("al", "bl")) > 0), 17, "remove", "before", "bdb", added,
            "Inclusion"),
        req(incl & ~bw & ~aw & (F.size(F.array_except("bl", "al")) > 0), 18, "remove", "before", "bdb", dropped,
            "Inclusion"),
        req(~incl & ~bw & ~aw & (F.size(F.array_except("bl", "al")) > 0), 18, "modify", "after", "adb", dropped,
            "Inclusion"),
    ), lambda x: x.isNotNull())
    r = st.select(*KEY, F.posexplode(reqs).alias("req", "r")).select(*KEY, "req", "r.*")
    rkey = [*KEY, "req"]
    urls = img.cat.scope(r.select(*rkey, "db_names", "tables", "table_type"), rkey).select(*rkey, "url")
    items = (img.items("before").select(*KEY, "item", F.lit("before").alias("side"))
             .unionByName(img.items("after").select(*KEY, "item", F.lit("after").alias("side"))))
    return (r.join(urls, rkey).join(items, [*KEY, "side"])
            .select(*KEY, "item", "url", "trans_type", "trans_mode", F.lit(RECURSIVE).alias("trans_action"))
            .unionByName(gone).unionByName(new).distinct())


def database_listing(new_grants: DataFrame, new_scope: DataFrame, old_grants: DataFrame, old_scope: DataFrame,
                     dbs: DataFrame, base_url: str = DEFAULT_BASE_URL, key: list[str] = KEY) -> DataFrame:
    """Types 19 and 20: list access to the database folder for principals with table grants only.

    A principal lists a database's folder if it has a table-level grant in that database and
    no database-level grant at the folder or above it, which would include listing. One that
    lists a folder in the new snapshot but not in the old one gets ``r-x`` (19). One that no
    longer does gets ``---`` (20), unless a new database-level grant covers the folder. Both are
    non-recursive modifies of the folder alone.

    Grants name principals by ``key`` and scopes have the places of each. Whole databases are looked up
    above the folders in question only, so no row is formed for a principal and each database it is granted.
    """
    folders = dbs.select(F.lower("name").alias("db_name"),
                         rewrite_location("db_location_uri", base_url).alias("folder")).where("folder is not null")
    k = ["url", "principal_type", "principal"]

    def uncovered(rows, wide):
        named, databases = wide
        above = (rows.select("url").distinct().select("url", F.explode(ancestors("url")).alias("above"))
                 .join(databases, "above").select("url", *key).distinct())
        return rows.join(rows.join(above, "url").join(named, [*key, *k[1:]], "left_semi").select(*k), k, "left_anti")

    def listing(g, s):
        named = materialize(g.select(*key, *k[1:]).distinct())
        wide = named, s.where("level = 'database'").select(*key, F.col("url").alias("above"))
        tables = s.where("level = 'table'").join(folders, "db_name").select(*key, F.col("folder").alias("url")).distinct()
        return materialize(uncovered(materialize(named.join(tables, key).select(*k).distinct()), wide)), wide

    (new, wide), (old, _) = listing(new_grants, new_scope), listing(old_grants, old_scope)
    gained = new.join(old, k, "left_anti").select(*k, F.lit(19).alias("trans_type"), F.lit("r-x").alias("rwx"))
    lost = uncovered(old.join(new, k, "left_anti"), wide).select(*k, F.lit(20).alias("trans_type"), F.lit("---").alias("rwx"))
    return (gained.unionByName(lost)
            .select(*k, "trans_type", "rwx", F.lit("modify").alias("trans_mode"), F.lit(SINGLE).alias("trans_action")))


def resync(policies: DataFrame, scope: DataFrame, aces: DataFrame) -> DataFrame:
    """Type 11: the current grants of enabled policies as fresh recursive modify work."""
    p = policies.where(F.col("is_enabled")).select(*KEY)
    return (aces.join(p, KEY, "left_semi").join(scope.select(*KEY, "url"), KEY)
            .select(F.col("repository_name"), F.col("id").alias("policy_id"), "item", "url",
                    F.lit(11).alias("trans_type"), F.lit("modify").alias("trans_mode"),
                    F.lit(RECURSIVE).alias("trans_action"), F.col("rwx").alias("adl_permission_str"),
                    F.col("acentry_modify").alias("acentry"),
                    F.when(F.col("acentry_modify") == "", "Ignored").otherwise("Validate").alias("trans_status")))


def classify(ledger: DataFrame) -> DataFrame:
    """Starting status and main reason of each recorded work item."""
    empty = F.trim(F.coalesce("acentry", F.lit(""))) == ""
    status = F.when(F.col("storage_url").isNull() | empty, "Ignored").otherwise("Validate")
    reason = (F.when(F.col("storage_url").isNull(), "null_path")
              .when(empty & (F.col("all_principals_excluded") == "Y"), "all_excluded")
              .when(empty, "none_resolved")
              .when(F.trim(F.coalesce("principals_excluded", F.lit(""))) != "", "some_excluded"))
    return ledger.select("txn_id", status.alias("status"), reason.alias("reason"))
