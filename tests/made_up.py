"""A made-up metastore, directory and policy change feed for tests of the sync jobs."""

from __future__ import annotations

import json

from lakeacl.sources.tables import SCHEMAS

STORE, LAKE = "abfs://c@h.example", "https://h.example/c"
TABLES = {1: ("a", "t1", "a.db/t1"), 2: ("a", "t2", "a.db/t2"), 6: ("a", "t3", "a.db/t3"), 3: ("b", "t1", "b.db/t1"), 4: ("b", "t3", "b.db/t3"),
          5: ("b", "far", "elsewhere/far")}


def image(version, seq, op, policy, items, db, tables="*", table_type="Inclusion"):
    perms = [{"userList": [user], "groupList": [], "permList": access} for user, *access in items]
    return {"version": version, "seq": seq, "op": op, "id": policy, "name": f"p{policy}", "repository_name": "r",
            "paths": f"['{STORE}/{db}.db']", "db_names": f"['{db}']", "databases": db, "perm_map_list": json.dumps(perms),
            "service_type": "hive", "status": "Enabled", "tables": tables, "table_type": table_type}


def update(seq, policy, before, after, version=1001):
    return [image(version, seq, 3, policy, *before), image(version, seq, 4, policy, *after)]


def write_tables(spark, folder, feed, users=5):
    """The tables that a sync reads: databases a and b with ``TABLES``, and users u1, u2, ... (object ids o1, o2, ...)."""
    rows = {
        "policy_changes": feed,
        "hive_dbs": [{"db_id": k, "name": n, "db_location_uri": f"{STORE}/{n}.db"} for k, n in enumerate("ab")],
        "hive_tbls": [{"tbl_id": k, "sd_id": k, "db_id": "ab".index(db), "tbl_name": name} for k, (db, name, _) in TABLES.items()],
        "hive_sds": [{"sd_id": k, "location": f"{STORE}/{path}"} for k, (_, _, path) in TABLES.items()],
        "directory_entries": [{"oid": f"o{k}", "principal_type": "user", "name": f"u{k}", "account_enabled": True} for k in range(1, users + 1)],
        "perm_rules": [{"rule_id": k, "access_name": name, "acl_letter": name[0]} for k, name in enumerate(("read", "write"))],
        "exclusion_rules": [], "txn_ledger": []}
    for name, content in rows.items():
        full = [tuple(row.get(c) for c in SCHEMAS[name].names) for row in content]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
