"""Effective access where policies on database patterns grant on very many folders.

Such folders mostly have the same policies at and above them, so their access is worked out
once for each set of policies and only then written out for each folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.functions.acl import rwx
from lakeacl.functions.urls import ancestors
from lakeacl.operators.acls import numbered
from lakeacl.operators.grants import inherited, near
from lakeacl.operators.principals import principal_names
from lakeacl.session import materialize

WHO = ["principal_type", "oid"]
#: The principals of a set of policies are spread over this many parts, as one set may cover most folders.
PARTS = 16


def effective_access(held: DataFrame, places: DataFrame, directory: DataFrame) -> DataFrame:
    """Who can do what on each granted URL, by the rule of maximum.

    ``held`` gives principals their letters by ``group``, and ``places`` has the urls of each group, as
    ``Lake.extents`` gives them. No row for a folder and a principal is shuffled unless a policy on named
    databases grants that principal something there or above.
    """
    wide = places.where("wide").select("group", F.col("url").alias("place"))
    narrow = materialize(held.join(places.where("not wide").select("group", "url"), "group"))
    above = wide.select(F.col("place").alias("url")).distinct().select("url", F.explode(ancestors("url")).alias("place"))
    sets = above.join(wide, "place").groupBy("url").agg(
        F.sort_array(F.collect_set(F.struct("group", (F.col("place") == F.col("url")).alias("here")))).alias("groups"))
    folders, kinds = numbered(sets, ["groups"])
    folders = materialize(folders.withColumnRenamed("group", "kind"))
    given = materialize(kinds.select(F.col("group").alias("kind"), F.inline("groups")).join(held, "group").groupBy("kind", *WHO)
                        .agg(F.bit_or("mask").alias("mask"), F.min("id").alias("min_policy_id"), F.max("here").alias("here"))
                        .where("here").drop("here"))

    named = narrow.select("url", *WHO).distinct()
    both = (above.join(named.withColumnRenamed("url", "place"), "place").join(folders, "url")
            .join(given, ["kind", *WHO], "left_semi").select("url", *WHO))
    single = materialize(named.unionByName(both).distinct())
    apart = inherited(single, narrow.unionByName(near(single, held, places.where("wide"))))

    part = F.pmod(F.xxhash64(*WHO), F.lit(PARTS)).alias("part")
    done = single.groupBy("url", part).agg(F.collect_list(F.struct(*WHO)).alias("done"))
    targets = folders.select("url", "kind", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")).alias("part")).join(done, ["url", "part"], "left")
    names = principal_names(directory)
    columns = ["url", "principal_type", "principal", "oid", rwx("mask").alias("rwx"), "min_policy_id"]
    spread = (given.join(names, "oid", "left").select("*", part).join(targets, ["kind", "part"])
              .where(~F.coalesce(F.array_contains("done", F.struct(*WHO)), F.lit(False))))
    return apart.join(names, "oid", "left").select(*columns).unionByName(spread.select(*columns))
