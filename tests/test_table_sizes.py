"""Joins are planned by the memory that rows take, not by the size of their compressed files."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeacl.session import materialize
from lakeacl.sources.tables import Tables


def test_well_compressed_tables_are_not_broadcast(spark, odd, capsys):
    Tables(spark, odd)
    folder = F.concat(F.lit("https://lake.example/warehouse/a-database-with-a-long-name.db/table-"), F.pmod(F.xxhash64("id"), F.lit(1000)))
    grants = materialize(spark.range(400_000).select(folder.alias("url"), F.lit("user").alias("principal_type")))
    grants.join(grants.select("url"), "url", "left_semi").explain()
    grants.join(spark.createDataFrame([("user", 1)], "principal_type string, rank int").hint("broadcast"), "principal_type").explain()
    large, small = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert "BroadcastHashJoin" not in large and "BroadcastHashJoin" in small
