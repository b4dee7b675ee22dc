"""ACL operators: lake ACL entries, and the effect of ACL work items on the lake inventory.

A recursive work item reaches its folder and every object below it; objects are matched
to item folders by an equality join on their exploded ancestors, after a semi join that
keeps only ancestors that are item folders. Entries set by several items resolve by apply
order: run, path depth, remove before modify, transaction id; the last write wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeacl.functions.acl import LETTER_BITS, explode_entries
from lakeacl.functions.urls import ancestors, depth, parent, url_parts
from lakeacl.session import materialize

WORK_STATUSES = ["Pending", "Queued", "De-queued", "InProgress"]
RECURSIVE = "setAccessControlRecursive"
SINGLE = "setAccessControl"
BATCH_SIZE = 2000
ENTRY_KEY = ["url", "scope", "principal_type", "oid"]


def letters(perm) -> F.Column:
    """Array of the letters r, w, x present in a permission text."""
    p = F.col(perm) if isinstance(perm, str) else perm
    return F.filter(F.array(*[F.when(F.instr(p, x) > 0, F.lit(x)) for x in LETTER_BITS]), lambda x: x.isNotNull())


def acl_entries(objects: DataFrame, keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Named entries of each object's ACL: ``keep`` columns plus scope, type, oid and perm.

    Each object's ACL text is parsed within its row, so no text is shuffled beside its entries.
    """
    return explode_entries(objects, "acl", list(keep)).drop("entry")


def numbered(rows: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the number of their ``group`` instead of ``cols``, and each group's number and ``cols``.

    A group is a distinct combination of ``cols``, which must not be null. What is worked out for a group
    carries its number, as ACL texts grow with the entries that are taken from them.
    """
    rows = materialize(rows)
    groups = materialize(rows.select(*cols).distinct().withColumn("group", F.monotonically_increasing_id()))
    return rows.join(groups, cols).drop(*cols), groups


def actual_letters(objects: DataFrame) -> DataFrame:
    """One row per (url, principal_type, oid, letter) of the named access entries.

    Each object's ACL text is parsed within its row, so nothing is shuffled.
    """
    entries = F.transform(F.split("acl", ","), lambda e: F.split(F.trim(e), ":"))
    named = F.filter(entries, lambda p: F.get(p, 0).isin("user", "group") & (F.get(p, 1) != "") & (F.size(p) == 3))
    held = F.transform(named, lambda p: F.transform(letters(F.get(p, 2)), lambda x: F.concat_ws(":", F.get(p, 0), F.get(p, 1), x)))
    rows = objects.select("url", F.explode(F.array_distinct(F.flatten(held))).alias("held"))
    part = [F.split_part("held", F.lit(":"), F.lit(n)) for n in (1, 2, 3)]
    return rows.select("url", *[p.alias(name) for p, name in zip(part, ("principal_type", "oid", "letter"), strict=True)])


def orphan_entries(objects: DataFrame, directory: DataFrame) -> DataFrame:
    """Entries naming object ids missing from the directory.

    The distinct ids are checked first (a partial aggregation, so a principal named on
    every object costs one row), then entries are kept by a semi join on the orphans.
    Entries carry the number of their ACL text, not the text.
    """
    o, texts = numbered(objects.where(F.col("acl").isNotNull()).select("url", "acl"), ["acl"])
    parsed = acl_entries(texts, ("group",))
    orphans = parsed.select("oid").distinct().join(directory.select("oid"), "oid", "left_anti")
    per_text = (parsed.join(orphans, "oid", "left_semi")
                .groupBy("group", "scope", "principal_type", "oid").agg(F.max("perm").alias("rwx")))
    return o.join(per_text, "group").select(*ENTRY_KEY, "rwx")


def granted_path_acls(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Stored ACL text of every granted URL present in the inventory (children not read)."""
    urls = grants.select("url").where(F.col("url").isNotNull() & (F.col("url") != "")).distinct()
    return objects.select("url", "acl").join(urls, "url", "left_semi")


def url_split(objects: DataFrame) -> DataFrame:
    parts = url_parts("url")
    return objects.select("url", *[parts[k].alias(k) for k in ("host", "account", "container", "directory")])


def work_items(ledger: DataFrame, statuses: list[str], action: str | None = None, mode: str | None = None) -> DataFrame:
    cond = F.col("trans_status").isin(*statuses) & F.col("storage_url").isNotNull()
    if action:
        cond = cond & (F.col("trans_action") == action)
    if mode:
        cond = cond & (F.col("trans_mode") == mode)
    return ledger.where(cond)


def reached(objects: DataFrame, item_urls: DataFrame, cols: tuple[str, ...] = ("url", "is_dir")) -> DataFrame:
    """Objects at or below each item folder: ``cols`` plus ``storage_url``.

    ``item_urls`` holds distinct ``storage_url`` values. Ancestors that are not item
    folders are dropped by a semi join before the main join.
    """
    anc = objects.select(*cols, F.explode(ancestors("url")).alias("storage_url"))
    return anc.join(item_urls.select("storage_url").distinct(), "storage_url", "left_semi")


def _apply_order(mode_rank) -> F.Column:
    return F.struct(F.lit(1).alias("stage"), F.col("run_id"), depth("storage_url").alias("depth"),
                    mode_rank.alias("mode"), F.col("txn_id"))


def _ops(items: DataFrame) -> DataFrame:
    """Last operation per (item folder, recursive, scope, principal) in apply order.

    A remove deletes both the access and the default entry of the principal; a modify
    sets the entry it names. ``op`` is (remove, perm); ``ord`` the apply order.
    """
    e = explode_entries(items, "acentry", ["txn_id", "run_id", "storage_url", "trans_action", "trans_mode"])
    is_remove = F.col("trans_mode") == "remove"
    e = e.where(is_remove | F.col("perm").isNotNull())
    scopes = F.when(is_remove, F.array(F.lit("access"), F.lit("default"))).otherwise(F.array("scope"))
    return (e.select("txn_id", "run_id", "storage_url", "principal_type", "oid",
                     (F.col("trans_action") == RECURSIVE).alias("recursive"),
                     F.explode(scopes).alias("scope"),
                     F.struct(is_remove.alias("remove"), F.when(~is_remove, F.col("perm")).alias("perm")).alias("op"),
                     _apply_order(F.when(is_remove, 0).otherwise(1)).alias("ord"))
            .groupBy("storage_url", "recursive", "scope", "principal_type", "oid")
            .agg(F.max_by("op", "ord").alias("op"), F.max("ord").alias("ord")))


def _closure(rec_ops: DataFrame) -> DataFrame:
    """For each recursive item folder, the last operation per entry over that folder and
    every item folder above it: what an object whose deepest item folder it is receives.
    Only item folders take part, so this is small whatever the size of the lake."""
    folders = rec_ops.select(F.col("storage_url").alias("folder")).distinct()
    anc = folders.select("folder", F.explode(ancestors("folder")).alias("storage_url"))
    return (anc.join(rec_ops, "storage_url").groupBy("folder", "scope", "principal_type", "oid")
            .agg(F.max_by("op", "ord").alias("op"), F.max("ord").alias("ord")))


def placed(objects: DataFrame, folders: DataFrame) -> DataFrame:
    """``objects`` with ``folder``: the deepest of ``folders`` at or above each, null if there is none.

    It is looked up once for each distinct parent folder, whose ancestors are exploded, and handed
    down to the objects in it; an object that is one of the folders itself has its own url.
    """
    wanted = folders.select("folder").distinct()
    rows = objects.withColumn("parent", parent("url"))
    above = (rows.select("parent").distinct().select("parent", F.explode(ancestors("parent")).alias("folder"))
             .join(wanted, "folder", "left_semi").groupBy("parent").agg(F.max_by("folder", F.length("folder")).alias("inherited")))
    return (rows.join(wanted.withColumnRenamed("folder", "own"), F.col("url") == F.col("own"), "left").join(above, "parent", "left")
            .select(*objects.columns, F.coalesce("own", "inherited").alias("folder")))


def modify_recursive(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Entries that pending recursive modify work sets on its folders and everything below.

    Each object takes the combined operations of its deepest item folder, so the
    object-by-operation rows are formed once, in the final join.
    """
    items = work_items(ledger, ["Pending"], RECURSIVE, "modify")
    closure = _closure(_ops(items).drop("recursive"))
    return (placed(objects.select("url", "is_dir"), closure).join(closure, "folder").where((F.col("scope") == "access") | F.col("is_dir"))
            .select(*ENTRY_KEY, F.col("op.perm").alias("rwx")))


def remove_recursive(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Existing entries that pending recursive remove work deletes, with their letters.

    What an object loses depends on its ACL text and its deepest item folder only. It is worked out
    once for each such pair; objects that lose nothing form no further rows.
    """
    items = work_items(ledger, ["Pending"], RECURSIVE, "remove")
    who = explode_entries(items, "acentry", ["storage_url"]).select("storage_url", "principal_type", "oid").distinct()
    above = who.select(F.col("storage_url").alias("folder")).distinct().select("folder", F.explode(ancestors("folder")).alias("storage_url"))
    removed = materialize(above.join(who, "storage_url").select("folder", "principal_type", "oid").distinct())
    reached_objects = placed(objects.where(F.col("acl").isNotNull()).select("url", "acl"), removed).where(F.col("folder").isNotNull())
    o, groups = numbered(reached_objects, ["acl", "folder"])
    lost = (acl_entries(groups, ("group", "folder")).join(removed, ["folder", "principal_type", "oid"], "left_semi")
            .groupBy("group", "scope", "principal_type", "oid").agg(F.max("perm").alias("rwx")))
    return o.join(lost, "group").select(*ENTRY_KEY, "rwx")


def set_single(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Entries that pending non-recursive work sets on single folders; later runs win."""
    items = work_items(ledger, ["Pending"], SINGLE)
    e = (explode_entries(items, "acentry", ["txn_id", "run_id", "storage_url"]).where(F.col("perm").isNotNull())
         .withColumn("ord", F.struct("run_id", "txn_id")))
    o = objects.select(F.col("url").alias("storage_url"), "is_dir")
    j = e.join(o, "storage_url").where((F.col("scope") == "access") | F.col("is_dir"))
    return (j.groupBy(F.col("storage_url").alias("url"), "scope", "principal_type", "oid")
            .agg(F.max_by("perm", "ord").alias("rwx")))


def apply(ledger: DataFrame, objects: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Named ACL entries of every object after the runnable work items are applied.

    An object's result depends only on its ACL text, whether it is a folder, its deepest
    recursive item folder and any non-recursive work on the object itself. Results are
    computed once per distinct combination of those, with the existing entries as the
    earliest writes and each entry's last operation winning, then joined back to the
    objects. Default entries are set on folders only.

    Where entries are known as rows, they come as ``held`` (``ENTRY_KEY, perm``) instead of the objects'
    ACL texts, and each object is worked out by itself.
    """
    text = F.coalesce("acl", F.lit("")) if held is None else F.col("url")
    items = work_items(ledger, WORK_STATUSES).where(F.trim(F.coalesce("acentry", F.lit(""))) != "")
    ops = _ops(items)
    rec = ops.where("recursive").drop("recursive")
    single = ops.where(~F.col("recursive")).drop("recursive").withColumnRenamed("storage_url", "self_url")
    closure = materialize(_closure(rec))
    self_urls = single.select(F.col("self_url").alias("url")).distinct().withColumn("has_self", F.lit(True))
    reached_objects = placed(objects.select("url", text.alias("acl"), "is_dir").join(self_urls, "url", "left"), closure)
    o, groups = numbered(
        reached_objects.select("url", "acl", F.coalesce("folder", F.lit("")).alias("folder"), "is_dir",
                               F.when(F.col("has_self"), F.col("url")).otherwise(F.lit("")).alias("self_url")),
        ["acl", "folder", "is_dir", "self_url"])
    zero = F.struct(F.lit(0).alias("stage"), F.lit(None).cast("bigint").alias("run_id"), F.lit(0).alias("depth"),
                    F.lit(0).alias("mode"), F.lit(None).cast("bigint").alias("txn_id"))
    entry = ["group", "scope", "principal_type", "oid"]
    entries = acl_entries(groups, ("group",)) if held is None else held.join(groups.select("group", F.col("acl").alias("url")), "url")
    existing = entries.select(
        *entry, F.struct(F.lit(False).alias("remove"), F.col("perm").alias("perm")).alias("op"), zero.alias("ord"))
    settable = (F.col("scope") == "access") | F.col("is_dir")
    places = groups.drop("acl")
    from_folders = places.join(closure, "folder").where(settable).select(*entry, "op", "ord")
    from_self = places.where(F.col("self_url") != "").join(single, "self_url").where(settable).select(*entry, "op", "ord")
    final = materialize(existing.unionByName(from_folders).unionByName(from_self)
                        .groupBy(*entry).agg(F.max_by("op", "ord").alias("op")).where(~F.col("op.remove")))
    return o.join(final, "group").select(*ENTRY_KEY, F.col("op.perm").alias("rwx"))


def apply_counters(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Folders, files and unreadable objects each runnable item reaches.

    Objects are counted for each folder that holds them, and these counts are added up for the item
    folders above; no row is formed for an object and an ancestor, or for an item and an object.
    """
    items = (work_items(ledger, WORK_STATUSES).where(F.trim(F.coalesce("acentry", F.lit(""))) != "")
             .select("txn_id", "storage_url", (F.col("trans_action") == RECURSIVE).alias("recursive")))
    counts = ("dirs", "files", "failures")
    stats = [F.count_if(c).alias(name) for name, c in zip(counts, (F.col("is_dir"), ~F.col("is_dir"), F.col("acl").isNull()), strict=True)]
    held = objects.groupBy(parent("url").alias("url")).agg(*stats)
    itself = objects.join(items.select(F.col("storage_url").alias("url")).distinct(), "url", "left_semi").groupBy(F.col("url").alias("storage_url")).agg(*stats)
    below = (reached(held, items.where("recursive"), counts).unionByName(itself)
             .groupBy("storage_url").agg(*[F.sum(c).alias(c) for c in counts]))
    rec = items.where("recursive").join(below, "storage_url", "left")
    one = items.where(~F.col("recursive")).join(itself, "storage_url", "left")
    return rec.unionByName(one).select("txn_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                  for c in ("dirs", "files", "failures")])


def url_ranks(objects: DataFrame, bounds: DataFrame, partitions: int) -> DataFrame:
    """``key, side, rank``: urls (side 1) with their place in code-point order, and bounds with the number of urls before them.

    A bound of side 0 lies before a url equal to its ``key``, one of side 2 after it. Rows are ranked
    within ranges of the order, and the urls of earlier ranges are added. The ranges are written once,
    as computing them again would part the rows elsewhere.
    """
    rows = objects.select(F.col("url").alias("key"), F.lit(1).alias("side")).unionByName(bounds.select("key", "side").distinct())
    placed = materialize(rows.repartitionByRange(partitions, "key", "side").withColumn("part", F.spark_partition_id()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").agg(F.count_if(F.col("side") == 1).alias("urls")).select(
        "part", F.coalesce(F.sum("urls").over(earlier), F.lit(0)).alias("offset"))
    so_far = F.sum(F.when(F.col("side") == 1, 1).otherwise(0)).over(Window.partitionBy("part").orderBy("key", "side"))
    return placed.withColumn("so_far", so_far).join(offsets, "part").select("key", "side", (F.col("offset") + F.col("so_far")).alias("rank"))


def batch_resume(ledger: DataFrame, events: DataFrame, objects: DataFrame, size: int = BATCH_SIZE,
                 partitions: int | None = None) -> DataFrame:
    """Batches of ``size`` objects per recursive item, after its stored resume token.

    In code-point order, all urls below a folder follow each other: they lie between the folder's
    url with '/' and with '0', the next character. So every url is ranked once, an item needs only
    the ranks where its remaining subtree begins and ends, and its batches follow by arithmetic.
    The folder itself comes before them. No row is formed for an item and an object.
    """
    tokens = (events.where(F.col("kind") == "batch").dropDuplicates(["event_id"])
              .groupBy("txn_id").agg(F.max_by("token", "event_id").alias("done")))
    folder, done = F.col("storage_url"), F.col("done")
    begin = F.concat(folder, F.lit("/"))
    resumed = F.coalesce(done >= begin, F.lit(False))
    items = materialize(
        work_items(ledger, ["Pending", "InProgress"], RECURSIVE).select("txn_id", "storage_url").join(tokens, "txn_id", "left")
        .join(objects.select(F.col("url").alias("storage_url"), F.lit(1).alias("found")), "storage_url", "left")
        .select("txn_id", "storage_url", F.when(done.isNull() | (folder > done), F.coalesce("found", F.lit(0))).otherwise(0).alias("itself"),
                F.struct(F.when(resumed, done).otherwise(begin).alias("key"), F.when(resumed, 2).otherwise(0).alias("side")).alias("low"),
                F.struct(F.concat(folder, F.lit("0")).alias("key"), F.lit(0).alias("side")).alias("high")))
    n = partitions or int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = materialize(url_ranks(objects, items.select("low.*").unionByName(items.select("high.*")), n))
    bound = ranks.where("side <> 1").select(F.struct("key", "side").alias("bound"), "rank")
    spans = (items.join(bound.select(F.col("bound").alias("low"), F.col("rank").alias("first")), "low")
             .join(bound.select(F.col("bound").alias("high"), F.col("rank").alias("last")), "high")
             .withColumn("total", F.col("itself") + F.greatest(F.col("last") - F.col("first"), F.lit(0))).where("total > 0"))
    end = F.least((F.col("batch") + 1) * size, F.col("total"))
    batches = (spans.withColumn("batch", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("total") - 1) / size))))
               .withColumn("running_count", end).withColumn("rank", F.col("first") + end - F.col("itself")))
    urls = ranks.where("side = 1").select("rank", F.col("key").alias("url"))
    # A batch that holds the folder alone ends with it; its rank would be that of the url before the subtree.
    alone = F.col("running_count") == F.col("itself")
    return batches.join(urls, "rank", "left").select(
        "txn_id", F.col("batch").cast("int").alias("batch"), (F.col("running_count") - F.col("batch") * size).cast("bigint").alias("objects"),
        F.col("running_count").cast("bigint").alias("running_count"), F.when(alone, F.col("storage_url")).otherwise(F.col("url")).alias("token"))
