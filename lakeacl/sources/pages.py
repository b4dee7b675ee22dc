"""Landed policy pages: JSON responses of the policy server's paged list call.

Each file holds page objects ``{"resultSize": n, "startIndex": i, "vXPolicies": [...]}``,
one per line. Pages are read with an explicit schema; records that do not match it are
kept aside in ``_corrupt_record`` for quarantine instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, B = T.StringType(), T.LongType(), T.BooleanType()

PERM_ITEM_JSON = T.StructType([
    T.StructField("userList", T.ArrayType(S)), T.StructField("groupList", T.ArrayType(S)),
    T.StructField("permList", T.ArrayType(S))])

POLICY_JSON = T.StructType([
    T.StructField("id", L), T.StructField("policyName", S), T.StructField("repositoryName", S),
    T.StructField("repositoryType", S), T.StructField("permMapList", T.ArrayType(PERM_ITEM_JSON)),
    T.StructField("databases", S), T.StructField("tables", S), T.StructField("tableType", S),
    T.StructField("isEnabled", B), T.StructField("isRecursive", B)])

PAGE_JSON = T.StructType([
    T.StructField("sourceId", L), T.StructField("pollId", L), T.StructField("polledAt", T.TimestampType()),
    T.StructField("startIndex", T.IntegerType()), T.StructField("resultSize", T.IntegerType()),
    T.StructField("vXPolicies", T.ArrayType(POLICY_JSON)), T.StructField("_corrupt_record", S)])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Raw page records, with ``_corrupt_record`` set on lines that do not match the schema.

    The parsed pages are written once to the shared folder: Spark cannot query the
    corrupt-record column on its own straight from the JSON files, and the quarantine
    and the flattening both read the parse.
    """
    from lakeacl.session import materialize

    return materialize(spark.read.schema(PAGE_JSON).option("mode", "PERMISSIVE")
                       .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per policy per poll in the shape of the policy page table.

    Overlapping pages repeat policies; the copies are dropped on (poll, repository, id).
    """
    items = F.transform("p.permMapList", lambda it: F.struct(it["userList"].alias("user_list"),
                                                              it["groupList"].alias("group_list"),
                                                              it["permList"].alias("perm_list")))
    rows = (pages.where(F.col("_corrupt_record").isNull())
            .select(F.col("sourceId").alias("source_id"), F.col("pollId").alias("poll_id"),
                    F.col("polledAt").alias("polled_at"), F.col("startIndex").alias("start_index"),
                    F.explode("vXPolicies").alias("p"))
            .select("source_id", "poll_id", "polled_at", "start_index", F.col("p.id").alias("id"),
                    F.col("p.policyName").alias("policy_name"), F.col("p.repositoryName").alias("repository_name"),
                    F.col("p.repositoryType").alias("repository_type"), F.col("p.databases").alias("databases"),
                    F.col("p.tables").alias("tables"), F.col("p.tableType").alias("table_type"),
                    F.col("p.isEnabled").alias("is_enabled"), F.col("p.isRecursive").alias("is_recursive"),
                    items.alias("perm_map_list")))
    return rows.dropDuplicates(["poll_id", "repository_name", "id"])


def corrupt_pages(pages: DataFrame) -> DataFrame:
    """Lines that did not match the page schema, for the quarantine folder."""
    return pages.where(F.col("_corrupt_record").isNotNull()).select("pollId", "_corrupt_record")
