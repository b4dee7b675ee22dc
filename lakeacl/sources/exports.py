"""Policy exports: CSV files with a byte-order mark, a header and JSON in doubled quotes.

An export has the columns ``ID, Name, Resources, Service Type, Status, permMapList``.
Resources is list text such as ``path=[a, b]`` (the closing bracket may be missing) and
permMapList is JSON whose quotes are doubled inside the quoted CSV field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeacl.functions.text import clean, path_list, perm_map_json

EXPORT_COLUMNS = ["ID", "Name", "Resources", "Service Type", "Status", "permMapList"]
BOM = "\ufeff"


def read_policy_export(spark: SparkSession, path: str) -> DataFrame:
    """Policies of a CSV export: typed id, trimmed text, resource paths and parsed items.

    The header's byte-order mark is removed from the first column name. Rows whose
    permission text does not parse keep ``items`` null and ``bad_perm_map`` true, so the
    caller can quarantine them.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("enforceSchema", True).schema(schema).csv(path))
    raw = raw.toDF(*[c.lstrip(BOM) for c in raw.columns])
    items = perm_map_json("permMapList")
    return raw.select(
        F.regexp_replace(F.col("ID"), "^" + BOM, "").cast("bigint").alias("id"),
        clean("Name").alias("name"),
        path_list("Resources").alias("resources"),
        F.lower(F.trim("Service Type")).alias("service_type"),
        clean("Status").alias("status"),
        items.alias("items"),
        (F.col("permMapList").isNotNull() & items.isNull()).alias("bad_perm_map"))
