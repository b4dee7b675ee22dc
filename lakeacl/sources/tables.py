"""Explicit schemas of the project tables and a reader for a folder of them.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reading with an
explicit schema keeps types stable and lets Catalyst prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeacl.session import expect_compressed

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PERM_ITEM = T.StructType([
    T.StructField("user_list", T.ArrayType(S), True),
    T.StructField("group_list", T.ArrayType(S), True),
    T.StructField("perm_list", T.ArrayType(S), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "policy_sources": _schema(("source_id", L), ("endpoint", S), ("status", S), ("last_polled", TS),
                              ("retries", I), ("max_retries", I)),
    "exclusion_rules": _schema(("rule_id", L), ("type", S), ("identifier", S), ("date_entered", TS),
                               ("entered_by", S)),
    "perm_rules": _schema(("rule_id", L), ("access_name", S), ("acl_letter", S), ("date_entered", TS),
                          ("entered_by", S)),
    "hive_dbs": _schema(("db_id", L), ("name", S), ("db_location_uri", S), ("owner_name", S),
                        ("description", S)),
    "hive_tbls": _schema(("tbl_id", L), ("db_id", L), ("sd_id", L), ("tbl_name", S), ("tbl_type", S),
                         ("create_time", TS)),
    "hive_sds": _schema(("sd_id", L), ("location", S), ("input_format", S)),
    "directory_entries": _schema(("oid", S), ("principal_type", S), ("name", S), ("mail", S),
                                 ("account_enabled", B), ("created_at", TS)),
    "policy_pages": _schema(("source_id", L), ("poll_id", L), ("polled_at", TS), ("start_index", I),
                            ("id", L), ("policy_name", S), ("repository_name", S), ("repository_type", S),
                            ("databases", S), ("tables", S), ("table_type", S), ("is_enabled", B),
                            ("is_recursive", B), ("perm_map_list", T.ArrayType(PERM_ITEM)),
                            ("update_time", TS)),
    "policy_changes": _schema(("version", L), ("seq", L), ("op", I), ("captured_at", TS), ("id", L),
                              ("name", S), ("repository_name", S), ("resources", S), ("paths", S),
                              ("perm_map_list", S), ("databases", S), ("db_names", S), ("is_recursive", S),
                              ("service_type", S), ("status", S), ("tables", S), ("table_type", S),
                              ("table_names", S)),
    "lake_objects": _schema(("url", S), ("is_dir", B), ("content_length", L), ("last_modified", TS),
                            ("owner", S), ("acl", S), ("listed_at", TS)),
    "txn_ledger": _schema(("txn_id", L), ("policy_id", L), ("repository_name", S), ("storage_url", S),
                          ("adl_path", S), ("trans_type", I), ("trans_action", S), ("trans_mode", S),
                          ("acentry", S), ("date_entered", TS), ("trans_status", S), ("trans_reason", S),
                          ("continuation_token", S), ("last_updated", TS), ("all_principals_excluded", S),
                          ("principals_excluded", S), ("exclusion_list", S), ("principals_included", S),
                          ("acl_count", L), ("adl_permission_str", S), ("permission_json", S),
                          ("depends_on", L), ("run_id", L)),
    "txn_events": _schema(("event_id", L), ("txn_id", L), ("event_at", TS), ("kind", S), ("files", L),
                          ("token", S), ("result", L), ("message", S), ("delivery", I)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class Tables:
    """The project tables of one folder, read lazily with their explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        expect_compressed(spark)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.folder, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
