"""Repairs and entry counts of lake ACLs against plain Python, and laws of the ledger's validation."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from lakeacl.plans import lake as jobs
from lakeacl.plans.context import Lake

ROOT = "https://h/c"
GRANTS = "repository_name string, id long, url string, principal_type string, oid string, mask int"


def above(url):
    parts = url.split("/")
    return {"/".join(parts[:n]) for n in range(3, len(parts) + 1)}


def test_entry_counts(spark, odd):
    lake = Lake(spark, odd)
    granted, stored = defaultdict(set), {r.url: r.acl for r in lake.t.lake_objects.select("url", "acl").collect()}
    for r in lake.rgrants.collect():
        granted[r.url].add((r.principal_type, r.oid))
    expected = set()
    for url in granted:
        inherited = set().union(*(granted.get(u, set()) for u in above(url)))
        named = {tuple(e.strip().split(":")[:2]) for e in (stored.get(url) or "").split(",") if e.strip().split(":")[0] in ("user", "group")}
        kept = len({e for e in named if e[1]} - inherited)
        total = len(inherited) + kept + 4
        expected.add((url, len(inherited), kept, total, total > 8))
    got = [tuple(r) for r in jobs.acl_entry_limit(spark, odd, max_entries=8).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and {r[4] for r in got} == {True, False}


@pytest.fixture
def ledger(spark):
    """Made-up work items, one for each rule of the validation."""
    both, named = "user:u1:r--,default:user:u1:r--,group:u1:r--", '{"user": [{"name": "ann", "oid": "u1"}], "group": [{"name": "all", "oid": "g1"}]}'
    rows = [(1, 1, 1, f"{ROOT}/a", "modify", "user:u1:r--", "InProgress", "", "{}"), (2, 1, 2, f"{ROOT}/a", "remove", "user:u1", "Validate", "", "{}"),
            (3, 2, 1, f"{ROOT}/a", "remove", "user:u1", "Validate", "", "{}"), (4, 2, 1, None, "modify", "user:u9:r--", "Validate", "", "{}"),
            (5, 2, 1, f"{ROOT}/b", "modify", " ", "Validate", "", "{}"), (6, 2, 1, f"{ROOT}/b", "modify", both, "Recalculate", "bob, ann", named),
            (7, 2, 1, f"{ROOT}/b", "modify", "user:u1:r--", "Recalculate", "ann", named), (8, 2, 1, f"{ROOT}/b", "modify", both, "Recalculate", "ann", "no json"),
            (9, 2, 1, f"{ROOT}/b", "modify", "user:u2:r--,user:u3:r--", "Validate", "", "{}"), (10, 3, 9, f"{ROOT}/b", "modify", "user:u4:r--", "Pending", "", "{}"),
            (11, 3, 9, f"{ROOT}/b", "modify", "user:u4:r--", "Done", "", "{}")]
    return spark.createDataFrame([("r", "setAccessControlRecursive", *r) for r in rows], "repository_name string, trans_action string, txn_id long, policy_id long, "
                                 "trans_type int, storage_url string, trans_mode string, acentry string, trans_status string, principals_excluded string, principals_included string")
