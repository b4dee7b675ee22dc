"""Work for policy changes, resyncs and conflicts, against results worked out by hand (all policies and ledgers are made up)."""

from __future__ import annotations

import json

import pytest

from lakeacl.operators import transactions
from lakeacl.plans import sync
from made_up import LAKE, image, write_tables

A, B = f"{LAKE}/a.db", f"{LAKE}/b.db"


def item(access, users=(), groups=()):
    return {"userList": [*users], "groupList": [*groups], "permList": [*access]}


READ = [item(["read"], ["u1"])]


def change(policy, before, after):
    """Both images of an update; each side is (items, database, other fields)."""
    return [image(1001, policy, op, policy, [], db) | {"perm_map_list": json.dumps(items)} | more
            for op, (items, db, more) in ((3, before), (4, after))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    off, listed, excluded = {"status": "Disabled"}, {"tables": "t1"}, {"tables": "t1", "table_type": "Exclusion"}
    feed = [
        *change(1, (READ, "a", off), (READ, "b", {})), *change(2, (READ, "a", {}), (READ, "b", off)),
        *change(3, ([item(["read"], ["u1", " u2"], ["g1"])], "a", {}), ([item(["read", "read"], ["u3", "u2"], ["g2"])], "a", {})),
        *change(4, ([item(["read", "write"], ["u1"])], "a", {}), ([item(["admin", "read"], ["u1"], ["g1"])], "a", {})),
        *change(5, (READ, "a", {}), (READ, "b", {})), *change(6, (READ, "a", listed), (READ, "a", excluded)),
        *change(7, ([*READ, item(["write"], ["u4"])], "a", {}), (READ, "a", {})), *change(8, (READ, "a", off), ([], "a", off)),
        image(1001, 9, 2, 9, [("u1", "read")], "a"), image(1001, 10, 1, 10, [("u1", "read")], "b")]
    path = tmp_path_factory.mktemp("changes")
    write_tables(spark, path, feed)
    return str(path)


def rows(frame, *columns):
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in frame.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_differences(spark, folder):
    assert rows(sync.policy_diff(spark, folder), "id", "item", "users_added", "users_removed", "groups_added", "groups_removed",
                "perms_added", "perms_removed") == {
        (3, 0, ("u3",), ("u1",), ("g2",), ("g1",), (), ()), (4, 0, (), (), ("g1",), (), ("admin",), ("write",)),
        (7, 1, (), ("u4",), (), (), (), ("write",)), (8, 0, (), ("u1",), (), (), (), ("read",))}


def test_inserts_deletes_and_status(spark, folder):
    work = ("id", "item", "url", "trans_type", "trans_mode")
    assert rows(sync.txn_new_policy(spark, folder), *work) == {(9, 0, A, 1, "modify")}
    assert rows(sync.txn_deleted_policy(spark, folder), *work) == {(10, 0, B, 2, "remove")}
    assert rows(sync.txn_status_change(spark, folder), *work) == {(1, 0, B, 3, "modify"), (2, 0, A, 4, "remove")}


def test_principals_and_access(spark, folder):
    assert rows(sync.txn_principal_change(spark, folder), "id", "item", "url", "trans_type", "principal_type", "principal", "trans_mode", "access") == {
        (3, 0, A, 5, "user", "u1", "remove", ()), (3, 0, A, 5, "group", "g1", "remove", ()),
        (3, 0, A, 6, "user", "u3", "modify", ("read",)), (3, 0, A, 6, "group", "g2", "modify", ("read",)),
        (4, 0, A, 6, "group", "g1", "modify", ("admin", "read")), (7, 1, A, 5, "user", "u4", "remove", ())}
    assert rows(sync.txn_access_change(spark, folder), "id", "item", "url", "trans_type", "trans_mode", "users", "groups", "access") == {
        (4, 0, A, 7, "modify", ("u1",), ("g1",), ("admin", "read")), (4, 0, A, 8, "modify", ("u1",), ("g1",), ("admin", "read")),
        (7, 1, A, 7, "modify", (), (), ())}


def test_paths_and_table_modes(spark, folder):
    work = ("id", "item", "url", "trans_type", "trans_mode")
    assert rows(sync.txn_path_change(spark, folder), *work) == {(5, 0, A, 9, "remove"), (5, 0, B, 10, "modify")}
    assert rows(sync.txn_table_mode_flip(spark, folder), *work) == {
        (6, 0, f"{A}/t1", 14, "remove"), (6, 0, f"{A}/t2", 14, "modify"), (6, 0, f"{A}/t3", 14, "modify")}


def test_resync_of_current_grants(spark, odd):
    policies = spark.createDataFrame([("r", 1, True), ("r", 2, False), ("s", 1, True)], "repository_name string, id long, is_enabled boolean")
    scope = spark.createDataFrame([("r", 1, A), ("r", 1, B), ("r", 2, A), ("s", 1, B)], "repository_name string, id long, url string")
    aces = spark.createDataFrame([("r", 1, 0, "r--", "user:o1:r--,default:user:o1:r--"), ("r", 1, 1, "rw-", ""), ("r", 2, 0, "r--", "user:o2:r--")],
                                 "repository_name string, id long, item int, rwx string, acentry_modify string")
    got = transactions.resync(policies, scope, aces)
    assert rows(got, "repository_name", "policy_id", "item", "url", "trans_type", "trans_mode", "adl_permission_str", "acentry", "trans_status") == {
        ("r", 1, k, url, 11, "modify", letters, text, status) for url in (A, B)
        for k, letters, text, status in ((0, "r--", "user:o1:r--,default:user:o1:r--", "Validate"), (1, "rw-", "", "Ignored"))}
    whole = sync.full_resync(spark, odd).collect()
    chosen = {(r.repository_name, r.policy_id) for r in whole[:1]}
    keys = spark.createDataFrame([*chosen, ("nowhere", 1)], "repository_name string, policy_id long")
    assert sorted(sync.txn_policy_resync(spark, odd, keys).collect()) == sorted(r for r in whole if (r.repository_name, r.policy_id) in chosen)
