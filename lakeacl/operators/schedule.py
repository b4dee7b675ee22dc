"""Waves of ACL work: which work items can run at once, and which one each of the others waits for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeacl.functions.acl import explode_entries
from lakeacl.functions.urls import depth, strict_ancestors
from lakeacl.operators.acls import RECURSIVE, WORK_STATUSES, work_items
from lakeacl.session import materialize

GROUP = ["place", "principal_type", "oid"]
#: The order in which ``acls.apply`` lets work items take effect.
ORDER = ["run_id", "depth", "mode", "txn_id"]


def meetings(items: DataFrame) -> DataFrame:
    """Work items that may disturb each other, grouped by place and principal.

    A group holds the items at a place (``own``) and those below it that recursive items there
    (``whole``) reach too. Items at a place wait for each other, recursive ones also for those below,
    and those below for recursive ones. Two items that disturb each other always meet in a group.
    """
    named = (explode_entries(items, "acentry", ["txn_id", "storage_url", "whole", "ord"])
             .select("txn_id", "storage_url", "whole", "ord", *GROUP[1:]).distinct())
    own = named.select(F.col("storage_url").alias("place"), *GROUP[1:], "txn_id", "ord", "whole", F.lit(True).alias("own"))
    below = (named.select(F.explode(strict_ancestors("storage_url")).alias("place"), *GROUP[1:], "txn_id", "ord",
                          F.lit(False).alias("whole"), F.lit(False).alias("own"))
             .join(own.where("whole").select(*GROUP).distinct(), GROUP, "left_semi"))
    return own.unionByName(below)


def chained(met: DataFrame) -> DataFrame:
    """Adds how far along the group's two chains of waiting items each one is.

    ``nth`` counts the items at the place. ``level`` counts the steps of the chain that leads from one
    recursive item to the next, by way of an item between them where there is one.
    """
    so_far = Window.partitionBy(*GROUP).orderBy("ord")
    between = F.coalesce(~F.lag("whole").over(so_far), F.lit(False))
    steps = F.when(F.col("whole"), F.lit(1) + between.cast("int")).otherwise(0)
    rows = met.withColumn("size", F.count("*").over(Window.partitionBy(*GROUP))).where("size > 1").drop("size")
    return (rows.withColumn("steps", steps)
            .withColumn("nth", F.sum(F.col("own").cast("int")).over(so_far))
            .withColumn("level", F.sum("steps").over(so_far) + (~F.col("whole")).cast("int")).drop("steps"))


def waves(ledger: DataFrame) -> DataFrame:
    """``txn_id, wave, depends_on`` of each runnable work item.

    An item's wave is the length of the longest chain of items that wait for each other and end with it.
    Each pass follows the chains inside all groups to their ends at once, so there are as many passes as
    the longest chain changes between places and principals, not as many as it has items.
    """
    whole = F.col("trans_action") == RECURSIVE
    items = materialize(
        work_items(ledger, WORK_STATUSES).where(F.trim("acentry") != "").dropDuplicates(["txn_id"])
        .withColumn("depth", depth("storage_url")).withColumn("mode", F.when(F.col("trans_mode") == "remove", 0).otherwise(1))
        .select("txn_id", "storage_url", "acentry", whole.alias("whole"), F.struct(*ORDER).alias("ord")))
    met = materialize(chained(meetings(items)))
    before = Window.partitionBy(*GROUP).orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy(*GROUP).orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)

    known, total = met.select("txn_id", F.lit(0).cast("bigint").alias("wave")).distinct(), 0
    while True:
        ahead = F.col("wave") - F.col("level")
        rows = (met.join(known, "txn_id").withColumn("reached", F.max(ahead).over(up_to))
                .withColumn("by_place", F.col("nth") + F.max(F.when(F.col("own"), F.col("wave") - F.col("nth"))).over(before))
                .withColumn("by_all", F.col("level") + F.max(ahead).over(before))
                .withColumn("by_whole", F.col("level") + F.last(F.when(F.col("whole"), F.col("reached")), ignorenulls=True).over(before)))
        longest = F.greatest("wave", F.when(F.col("own"), F.col("by_place")), F.when(F.col("whole"), F.col("by_all")).otherwise(F.col("by_whole")))
        known = materialize(rows.groupBy("txn_id").agg(F.max(longest).alias("wave")))
        last, total = total, known.select(F.sum("wave")).first()[0] or 0
        if total == last:
            break

    this = F.struct("wave", "ord")
    awaited = F.greatest(F.when(F.col("own"), F.max(F.when(F.col("own"), this)).over(before)),
                         F.when(F.col("whole"), F.max(this).over(before)).otherwise(F.max(F.when(F.col("whole"), this)).over(before)))
    waits = met.join(known, "txn_id").withColumn("awaited", awaited).groupBy("txn_id").agg(F.max("awaited").alias("awaited"))
    return items.select("txn_id").join(waits, "txn_id", "left").select(
        "txn_id", F.coalesce(F.col("awaited.wave") + 1, F.lit(0)).cast("int").alias("wave"), F.col("awaited.ord.txn_id").alias("depends_on"))
