"""Change-feed operators: reading a range, classifying images, net images and item diffs.

The change feed holds text row images of the merged policy table: op 1 delete, 2 insert,
3 before and 4 after image of an update (both share ``seq``). Rows delivered twice are
copies, identified by (seq, op).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.functions.text import names, path_list, perm_map_json

CHANGE_KEY = ["seq", "op"]
ITEMS_TYPE = "array<struct<user_list:array<string>,group_list:array<string>,perm_list:array<string>>>"


def dedupe(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(CHANGE_KEY)


def range_read(changes: DataFrame, after: int | None = 1000, upto: int | None = None) -> DataFrame:
    """Images with ``after < version <= upto``; every version up to ``upto`` when ``after`` is None.

    ``upto`` defaults to the newest version, evaluated as a scalar subquery. The filter
    prunes partitions when the feed is partitioned by version.
    """
    hi = F.lit(upto) if upto is not None else changes.select(F.max("version")).scalar()
    cond = F.col("version") <= hi
    if after is not None:
        cond = cond & (F.col("version") > F.lit(after))
    return dedupe(changes.where(cond))


def classify(changes: DataFrame) -> DataFrame:
    """Hive images with their kind, enabled flag and resource list text."""
    return with_kind(changes).where("service = 'hive'").drop("service")


def with_kind(changes: DataFrame) -> DataFrame:
    """Images of every ``service`` with their kind, enabled flag and resource list text."""
    kind = F.when(F.col("op") == 1, "delete").when(F.col("op") == 2, "insert").when(F.col("op").isin(3, 4), "update")
    return (dedupe(changes).withColumn("service", F.lower(F.trim("service_type")))
            .withColumn("kind", kind)
            .withColumn("enabled", F.coalesce(F.lower(F.trim("status")).isin("enabled", "true"), F.lit(False)))
            .withColumn("resource", F.coalesce("resources", "paths")))


IMAGE_FIELDS = ["enabled", "perm_map_list", "resource", "db_names", "tables", "table_type", "name", "version",
                "seq", "op"]


def net_images(classified: DataFrame) -> DataFrame:
    """One net before and after image per (repository_name, id) over all its changes.

    Ordered by (version, seq, op): the before image is the first row if it is a delete or
    before image, the after image the last row if it is an insert or after image. A null
    permission list in a before image means unchanged and is taken from the after image of
    the same change. ``min_by``/``max_by`` are partial aggregations, so a policy with many
    changes is reduced map-side.
    """
    after_pml = (classified.where(F.col("op") == 4)
                 .select("seq", F.col("perm_map_list").alias("after_pml")).dropDuplicates(["seq"]))
    c = (classified.join(after_pml, "seq", "left")
         .withColumn("perm_map_list", F.when((F.col("op") == 3) & F.col("perm_map_list").isNull(), F.col("after_pml"))
                     .otherwise(F.col("perm_map_list"))))
    order = F.struct("version", "seq", "op")
    img = F.struct(*IMAGE_FIELDS)
    g = c.groupBy("repository_name", "id").agg(F.min_by(img, order).alias("first"),
                                               F.max_by(img, order).alias("last"))
    before = F.when(F.col("first.op").isin(1, 3), F.col("first"))
    after = F.when(F.col("last.op").isin(2, 4), F.col("last"))
    g = g.select("repository_name", "id", before.alias("b"), after.alias("a"))
    kind = (F.when(F.col("b").isNull() & F.col("a").isNull(), "none").when(F.col("b").isNull(), "insert")
            .when(F.col("a").isNull(), "delete").otherwise("update"))
    cols = [F.col(f"{side}.{f}").alias(f"{prefix}_{f}") for side, prefix in (("b", "before"), ("a", "after"))
            for f in IMAGE_FIELDS[:7]]
    return g.select("repository_name", "id", kind.alias("kind"), *cols)


NET_COLUMNS = ["repository_name", "id", "kind", "before_enabled", "after_enabled", "before_perm_map_list",
               "after_perm_map_list", "before_resource", "after_resource"]


def newest_images(classified: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """The last image of each policy, in order of (version, seq, op), also where it is a delete.

    Columns named in ``more`` are kept beside those of ``IMAGE_FIELDS``.

    The result can be joined with later images and reduced again, so a run needs only the
    images that the last one left, and images that come late or twice change nothing wrongly.
    """
    img = F.struct(*IMAGE_FIELDS, *more)
    return (classified.groupBy("repository_name", "id").agg(F.max_by(img, F.struct("version", "seq", "op")).alias("image"))
            .select("repository_name", "id", "image.*"))


def in_force(newest: DataFrame) -> DataFrame:
    """The policies that exist after their ``newest_images``, as after images."""
    return newest.where("op <> 1").select("repository_name", "id", *[F.col(f).alias(f"after_{f}") for f in IMAGE_FIELDS[:7]])


def between(old: DataFrame, new: DataFrame) -> DataFrame:
    """Net images, as ``net_images`` gives them, of the policies that differ between two states of ``in_force``."""
    fields = IMAGE_FIELDS[:7]
    b, a = (df.select("repository_name", "id", F.struct(*[F.col(f"after_{f}").alias(f) for f in fields]).alias(side))
            for df, side in ((old, "b"), (new, "a")))
    kind = F.when(F.col("b").isNull(), "insert").when(F.col("a").isNull(), "delete").otherwise("update")
    cols = [F.col(f"{side}.{f}").alias(f"{prefix}_{f}") for side, prefix in (("b", "before"), ("a", "after")) for f in fields]
    return (b.join(a, ["repository_name", "id"], "full").where(~F.col("b").eqNullSafe(F.col("a")))
            .select("repository_name", "id", kind.alias("kind"), *cols))


def image_items(net: DataFrame, side: str, key: tuple[str, ...] = ("repository_name", "id")) -> DataFrame:
    """(key, item, users, groups, perms) of one image's permission list."""
    parsed = perm_map_json(F.col(f"{side}_perm_map_list"))
    return (net.select(*key, F.posexplode(parsed).alias("item", "it"))
            .select(*key, "item", names(F.col("it.user_list")).alias("users"),
                    names(F.col("it.group_list")).alias("groups"), names(F.col("it.perm_list")).alias("perms")))


def diff(net: DataFrame) -> DataFrame:
    """Added and removed users, groups and accesses per item position of updated policies."""
    u = net.where(F.col("kind") == "update")
    empty = F.array().cast(ITEMS_TYPE)
    b = F.coalesce(perm_map_json("before_perm_map_list"), empty)
    a = F.coalesce(perm_map_json("after_perm_map_list"), empty)
    n = F.greatest(F.size(b), F.size(a))
    rows = (u.select("repository_name", "id", b.alias("b"), a.alias("a"), n.alias("n"))
            .where(F.col("n") > 0)
            .select("repository_name", "id", "b", "a", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("item")))

    def side(arr, field):
        return F.array_distinct(names(F.get(F.col(arr), F.col("item"))[field]))

    pairs = {f: (side("b", f), side("a", f)) for f in ("user_list", "group_list", "perm_list")}
    out = rows.select(
        "repository_name", "id", "item",
        *[F.array_sort(F.array_except(a_, b_)).alias(f"{nm}_added") for nm, (b_, a_) in
          zip(("users", "groups", "perms"), pairs.values())],
        *[F.array_sort(F.array_except(b_, a_)).alias(f"{nm}_removed") for nm, (b_, a_) in
          zip(("users", "groups", "perms"), pairs.values())])
    cols = ["users_added", "users_removed", "groups_added", "groups_removed", "perms_added", "perms_removed"]
    return out.select("repository_name", "id", "item", *cols).where(
        F.greatest(*[F.size(c) for c in cols]) > 0)


def resource_paths(changes: DataFrame) -> DataFrame:
    """One row per path of each image's path list text."""
    return (dedupe(changes).select("seq", "op", F.posexplode(path_list(F.coalesce("resources", "paths")))
                                   .alias("pos", "path")))


def perm_rows(changes: DataFrame) -> DataFrame:
    """Item, principal and access rows of each image's permission list JSON, as written."""
    parsed = (dedupe(changes).where(F.col("perm_map_list").isNotNull())
              .select("seq", "op", F.posexplode(perm_map_json("perm_map_list")).alias("item", "it")))
    both = F.concat(
        F.transform(F.coalesce(F.col("it.user_list"), F.array().cast("array<string>")),
                    lambda x: F.struct(F.lit("user").alias("principal_type"), x.alias("principal"))),
        F.transform(F.coalesce(F.col("it.group_list"), F.array().cast("array<string>")),
                    lambda x: F.struct(F.lit("group").alias("principal_type"), x.alias("principal"))))
    return (parsed.select("seq", "op", "item", F.col("it.perm_list").alias("perms"), F.inline(both))
            .select("seq", "op", "item", "principal_type", "principal", F.explode("perms").alias("access"))
            .where(F.col("principal").isNotNull() & F.col("access").isNotNull())
            .distinct())


def merge_metrics(changes: DataFrame) -> DataFrame:
    """Per version: images, policies, inserts, deletes, updates and the capture times."""
    return dedupe(changes).groupBy("version").agg(
        F.count(F.lit(1)).alias("images"),
        F.count_distinct("repository_name", "id").alias("policies"),
        F.count_if(F.col("op") == 2).alias("inserts"),
        F.count_if(F.col("op") == 1).alias("deletes"),
        F.count_distinct(F.when(F.col("op").isin(3, 4), F.col("seq"))).alias("updates"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"))


def latest_checkpoint(runs: DataFrame) -> DataFrame:
    """Checkpoint of the newest run of each application: ``application, run_id, checkpoint``."""
    newest = F.struct("end_run", "run_id")
    return runs.groupBy("application").agg(F.max_by("run_id", newest).alias("run_id"),
                                           F.max_by("checkpoint", newest).alias("checkpoint"),
                                           F.max("end_run").alias("end_run"))
