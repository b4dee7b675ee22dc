"""Who really has access in the lake: what tables' readers and writers reach, and what former accounts still hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeacl.functions.acl import ace_text, named_entries
from lakeacl.functions.urls import DEFAULT_BASE_URL, ancestors, parent, rewrite_location
from lakeacl.operators.principals import principal_names
from lakeacl.session import materialize

WHO = ["principal_type", "oid"]


def stale_removal(objects: DataFrame, directory: DataFrame) -> DataFrame:
    """Recursive work items that remove every entry of accounts which are disabled or not in the directory.

    An entry is removed from the highest object that names its principal; that reaches all below. The
    highest one is looked up for each distinct parent folder, not for each object. ``n_objects`` counts
    the objects that an item changes.
    """
    active = directory.where(F.coalesce("account_enabled", F.lit(True))).select("oid")
    who = F.array_distinct(F.transform(named_entries("acl"), lambda e: F.struct(*[e[name].alias(name) for name in WHO])))
    stale = materialize(objects.select("url", F.inline(who)).join(active, "oid", "left_anti").withColumn("parent", parent("url")))
    above = stale.select("parent").distinct().select("parent", F.explode(ancestors("parent")).alias("above"))
    # The highest of a folder's ancestors is the shortest, so it comes first in text order.
    highest = (above.join(stale.select(F.col("url").alias("above"), *WHO), "above")
               .groupBy("parent", *WHO).agg(F.min("above").alias("highest")))
    placed = stale.join(highest, ["parent", *WHO], "left").withColumn("top", F.coalesce("highest", "url"))
    rank = F.when(F.col("principal_type") == "user", 0).when(F.col("principal_type") == "group", 1).otherwise(2)
    removed = F.struct(rank.alias("rank"), *WHO, ace_text("principal_type", "oid").alias("text"))
    per_object = placed.groupBy("top", "url").agg(F.sort_array(F.collect_list(F.when(F.col("url") == F.col("top"), removed))).alias("removed"))
    return (per_object.groupBy(F.col("top").alias("url")).agg(F.max("removed").alias("removed"), F.count("*").alias("n_objects"))
            .select("url", F.array_join("removed.text", ",").alias("acentry"), F.size("removed").cast("bigint").alias("n_principals"), "n_objects",
                    F.lit("remove").alias("trans_mode"), F.lit("setAccessControlRecursive").alias("trans_action"), F.lit("Pending").alias("trans_status")))


def _holders(letter: str) -> Column:
    """Principals to whom an ACL's named access entries give ``letter``, unless its mask withholds it."""
    withheld = F.exists(F.split("acl", ","), lambda e: F.trim(e).startswith("mask::") & (F.instr(F.substring_index(e, ":", -1), letter) == 0))
    held = F.filter(named_entries("acl"), lambda e: (e["scope"] == "access") & (F.instr(e["perm"], letter) > 0) & ~withheld)
    return F.array_distinct(F.transform(held, lambda e: F.struct(*[e[name].alias(name) for name in WHO])))


def table_access(catalog: DataFrame, objects: DataFrame, directory: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """For each table and principal that reads or writes any of its files: how many files and bytes.

    Files are first counted for each folder and ACL text. Tables are looked up for folders, and ACLs
    parsed for each table and text, so a table with very many files costs as little as its variety.
    """
    tables = (catalog.select("tbl_id", "db_name", "tbl_name", rewrite_location("location", base_url).alias("table_url"))
              .where(F.col("table_url").isNotNull()))
    places = tables.select("table_url").distinct()
    files = objects.where(~F.col("is_dir")).select("url", parent("url").alias("parent"), "acl", F.coalesce("content_length", F.lit(0)).alias("bytes"))
    folders = materialize(files.groupBy("parent", "acl").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")))
    within = (folders.select("parent").distinct().select("parent", F.explode(ancestors("parent")).alias("table_url"))
              .join(places, "table_url", "left_semi"))
    below = folders.join(within, "parent").select("table_url", "acl", "files", "bytes")
    itself = files.withColumnRenamed("url", "table_url").join(places, "table_url", "left_semi").select("table_url", "acl", F.lit(1).alias("files"), "bytes")
    texts = materialize(below.unionByName(itself).groupBy("table_url", "acl").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes")))
    held = (texts.where("acl is not null").select("table_url", "files", "bytes", _holders("r").alias("readers"), _holders("w").alias("writers"))
            .withColumn("who", F.explode(F.array_union("readers", "writers"))))
    sums = [F.sum(F.when(F.array_contains(side, F.col("who")), F.col(amount)).otherwise(0)).alias(f"{name}_{amount}")
            for amount in ("files", "bytes") for side, name in (("readers", "readable"), ("writers", "writable"))]
    reached = held.groupBy("table_url", *[F.col(f"who.{name}").alias(name) for name in WHO]).agg(*sums)
    totals = texts.groupBy("table_url").agg(F.sum("files").alias("files"))
    return (tables.join(reached.join(totals, "table_url"), "table_url").join(principal_names(directory), "oid", "left")
            .select("tbl_id", "db_name", "tbl_name", *WHO, "principal", "files", "readable_files", "writable_files", "readable_bytes", "writable_bytes"))
