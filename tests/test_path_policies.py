"""Policies on HDFS paths beside hive policies: whose access changes, and the work it gives."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from lakeacl.operators import changes
from lakeacl.plans import jobs, paths
from lakeacl.sources.tables import Tables
from made_up import LAKE, STORE, image, write_tables


def path_image(version, seq, op, policy, items, *places, **other):
    """An HDFS policy on folders of the lake; its databases and tables must not matter."""
    return image(version, seq, op, policy, items, "b") | {"service_type": " HDFS ", "paths": json.dumps([f"{STORE}/{p}" for p in places])} | other


READ, BOTH = [("u1", "read")], [("u1", "read", "write")]
FEED = [
    image(1000, 1, 2, 1, READ, "a"),
    path_image(1000, 2, 2, 2, [("u1", "write"), ("u2", "read")], "a.db/t1/"),
    path_image(1000, 3, 2, 3, [("u3", "read")], "raw/x"),
    path_image(1000, 4, 2, 4, [("u4", "read")], "raw"),
    path_image(1001, 5, 1, 2, [("u1", "write"), ("u2", "read")], "a.db/t1/"),
    path_image(1001, 6, 3, 3, [("u3", "read")], "raw/x"), path_image(1001, 6, 4, 3, [("u3", "read", "write")], "raw/x", "raw/xy"),
    path_image(1001, 7, 4, 4, [("u4", "read")], "raw", status="Disabled"),
    path_image(1001, 8, 2, 5, [("u5", "read"), ("nobody", "read")], "raw/x/deep", "a.db"),
    path_image(1001, 9, 2, 6, "", "raw", perm_map_list="no json"),
]
CHANGED = {
    (f"{LAKE}/a.db/t1", "user", "o1", "rw-", "r--", "modify"), (f"{LAKE}/a.db/t1", "user", "o2", "r--", "---", "remove"),
    (f"{LAKE}/raw/x", "user", "o3", "r--", "rw-", "modify"), (f"{LAKE}/raw/xy", "user", "o3", "---", "rw-", "modify"),
    (f"{LAKE}/raw/x/deep", "user", "o3", "r--", "rw-", "modify"),
    *((f"{LAKE}/{place}", "user", "o4", "r--", "---", "remove") for place in ("raw", "raw/x", "raw/xy", "raw/x/deep")),
    *((f"{LAKE}/{place}", "user", "o5", "---", "r--", "modify") for place in ("raw/x/deep", "a.db", "a.db/t1")),
}


def test_path_policies_begin_change_and_end(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    write_tables(spark, folder, FEED + FEED[4:6])
    rows = [tuple(r) for r in paths.hdfs_policy_sync(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == CHANGED
    assert paths.hdfs_policy_sync(spark, folder, after=1001).isEmpty()

    first = jobs.run_path_sync(spark, folder, out, upto=1000)
    second = jobs.run_path_sync(spark, folder, out)
    assert (first["after"], first["checkpoint"], second["after"], second["checkpoint"]) == (None, 1000, 1000, 1001)
    assert jobs.run_path_sync(spark, folder, out)["rows"] == 0
    ledger = jobs.ledger_state(Tables(spark, folder).txn_ledger, out)
    assert ledger.count() == ledger.select("txn_id").distinct().count()
    # Work applied in order leaves the access that policies of both kinds give, also below the folders it names.
    entries = {}
    for item in ledger.where(f"run_id = {second['run_id']} and trans_status = 'Queued'").orderBy("txn_id").collect():
        for entry in item.acentry.split(","):
            if not entry.startswith("default:"):
                oid, letters = (entry.split(":") + ["---"])[1:3]
                for url in {row[0] for row in CHANGED}:
                    if url == item.storage_url or url.startswith(f"{item.storage_url}/"):
                        entries[url, oid] = letters
    assert {(url, oid): entries[url, oid] for url, _, oid, *_ in CHANGED} == {(url, oid): new for url, _, oid, _, new, _ in CHANGED}


def test_hive_sync_leaves_what_path_policies_grant(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    write_tables(spark, folder, [image(1000, 1, 2, 1, READ, "a"), path_image(1000, 2, 2, 2, [("u1", "write")], "a.db/t1"),
                                 image(1001, 3, 1, 1, READ, "a")])
    jobs.run_path_sync(spark, folder, out, upto=1000)
    run = jobs.run_sync(spark, folder, out, after=1000)
    work = jobs.ledger_state(Tables(spark, folder).txn_ledger, out).where(f"run_id = {run['run_id']} and trans_status = 'Queued'")
    assert [(r.storage_url, r.acentry) for r in work.orderBy("txn_id").collect()] == [
        (f"{LAKE}/a.db", "user:o1,default:user:o1"), (f"{LAKE}/a.db/t1", "user:o1:-w-,default:user:o1:-w-")]
