"""A sync run leaves each principal with the access that the new policies grant (made-up metastore, directory and feed)."""

from __future__ import annotations

import pytest

from lakeacl.plans import sync
from made_up import LAKE, image, update, write_tables

@pytest.fixture
def folder(spark, tmp_path):
    read, write = "read", "write"
    two, swapped = [("u2", read), ("u3", write)], [("u3", write), ("u2", read)]
    was = {1: ([("u1", read)], "a"), 2: ([("u1", write)], "a"), 3: (two, "b"), 4: ([("u4", read)], "a", "t1,t2"),
           5: ([("u5", read)], "b", "t1,far")}
    feed = [image(1000, k, 2, k, *args) for k, args in was.items()]
    feed += [image(1001, 12, 1, 2, *was[2]), *update(13, 3, was[3], (swapped, "b")),
             *update(14, 4, was[4], ([("u4", read)], "b", "t1,t3")), *update(15, 5, was[5], ([("u5", read)], "b"))]
    write_tables(spark, tmp_path, feed)
    return str(tmp_path)


def test_queries_take_the_changes_after_the_checkpoint(spark, folder):
    kinds = {r.id: r.kind for r in sync.update_net_image(spark, folder).collect()}
    assert kinds == {2: "delete", 3: "update", 4: "update", 5: "update"}
    assert {r.id for r in sync.policy_diff(spark, folder).collect()} == {3}
    assert [(r.id, r.url) for r in sync.txn_deleted_policy(spark, folder).collect()] == [(2, f"{LAKE}/a.db")]
    assert {r.id for r in sync.txn_table_list_change(spark, folder).collect()} == {4, 5}
    assert {r.kind for r in sync.update_net_image(spark, folder, after=None).collect()} == {"insert", "none"}
    assert sync.update_net_image(spark, folder, upto=1000).isEmpty()
