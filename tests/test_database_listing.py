"""Principals with only table-level grants may list their database's folder."""

from __future__ import annotations

from lakeacl.operators.transactions import database_listing
from lakeacl.plans import sync

LAKE = "https://h.example/c"


def snapshot(spark, *grants):
    """Grants and scope of made-up policies, one for each (principal, database, level, path)."""
    rows = [("r", k, f"{LAKE}/{path}", "user", who, "select", db, level) for k, (who, db, level, path) in enumerate(grants)]
    both = spark.createDataFrame(rows, "repository_name string, id long, url string, principal_type string, "
                                       "principal string, access string, db_name string, level string")
    return both.drop("db_name", "level"), both.select("repository_name", "id", "url", "db_name", "level")


def test_database_grants_replace_listing(spark):
    dbs = spark.createDataFrame([("A", "abfs://c@h.example/w/a"), ("b", "abfs://c@h.example/w/a1"), ("w", "abfs://c@h.example/w"),
                                 ("nowhere", None)], "name string, db_location_uri string")
    table, whole = ("a", "table", "w/a/t"), ("a", "database", "w/a")
    old = snapshot(spark, ("stays", *table), ("leaves", *table), ("widened", *table), ("narrowed", *table), ("narrowed", *whole))
    new = snapshot(spark, ("stays", *table), ("comes", *table), ("comes", "b", "database", "w/a1"), ("widened", *whole),
                   ("narrowed", *table), ("above", *table), ("above", "w", "database", "w"), ("lost", "nowhere", "table", "x/t"))
    rows = database_listing(*new, *old, dbs).collect()
    assert {(r.principal, r.trans_type, r.rwx) for r in rows} == {("comes", 19, "r-x"), ("narrowed", 19, "r-x"), ("leaves", 20, "---")}
    assert {(r.url, r.trans_mode, r.trans_action) for r in rows} == {(f"{LAKE}/w/a", "modify", "setAccessControl")}


def test_listing_is_on_unless_switched_off(spark, sf001):
    assert {r.trans_type for r in sync.txn_database_listing(spark, sf001).collect()} == {19, 20}
    assert sync.txn_database_listing(spark, sf001, allow_database_ls=False).isEmpty()
