"""Metastore copy over JDBC: databases, tables and storage descriptors as project tables.

Reads only the columns the jobs use, each table split into ranges of its id so the copy
runs as parallel tasks, and renames columns to the project table names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Metastore tables, their id column and the columns copied, as (source, target) names.
METASTORE_TABLES = {
    "hive_dbs": ("DBS", "DB_ID", [("DB_ID", "db_id"), ("NAME", "name"), ("DB_LOCATION_URI", "db_location_uri"),
                                  ("OWNER_NAME", "owner_name")]),
    "hive_tbls": ("TBLS", "TBL_ID", [("TBL_ID", "tbl_id"), ("DB_ID", "db_id"), ("SD_ID", "sd_id"),
                                     ("TBL_NAME", "tbl_name"), ("TBL_TYPE", "tbl_type"), ("CREATE_TIME", "create_time")]),
    "hive_sds": ("SDS", "SD_ID", [("SD_ID", "sd_id"), ("LOCATION", "location"), ("INPUT_FORMAT", "input_format")]),
}


def read_metastore_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                         partitions: int = 8) -> DataFrame:
    """One metastore table as a DataFrame with project column names.

    The id range is read first (one small query), then the table is read as
    ``partitions`` parallel range scans.
    """
    source, key, cols = METASTORE_TABLES[name]
    bounds = spark.read.jdbc(url, f"(select min({key}) lo, max({key}) hi from {source}) b",
                             properties=properties).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    select = ", ".join(f"{src} as {dst}" for src, dst in cols)
    query = f"(select {select} from {source}) t"
    key_col = dict(cols)[key]
    df = spark.read.jdbc(url, query, column=key_col, lowerBound=int(lo), upperBound=int(hi) + 1,
                         numPartitions=max(1, partitions), properties=properties)
    if name == "hive_tbls":
        df = df.withColumn("create_time", df["create_time"].cast("long").cast("timestamp"))
    return df


def copy_metastore(spark: SparkSession, url: str, properties: dict[str, str], out: str,
                   partitions: int = 8) -> dict[str, DataFrame]:
    """Copies the three tables whole to ``out/<table>.parquet``, replacing the last copy."""
    frames = {}
    for name in METASTORE_TABLES:
        df = read_metastore_table(spark, url, name, properties, partitions)
        df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{name}.parquet")
        frames[name] = spark.read.parquet(f"{out.rstrip('/')}/{name}.parquet")
    return frames
