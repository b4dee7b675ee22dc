"""Unreadable records, and the removal of stale access, on rows worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeacl.functions.text import whole_json
from lakeacl.operators import access, acls, quarantine
from lakeacl.plans.lake import stale_access_removal
from lakeacl.sources.tables import Tables

ENTRY = ["url", "scope", "principal_type", "oid"]

# Deliberately damaged permission lists, messages and principal texts, made up for these tests.
READABLE_LISTS = ["[]", "[{}]", " [{'userList': ['a']}]\n", '[{"userList": ["o\'b"], "more": null}]']
DAMAGED_LISTS = ["", " ", "null", '[{"a": 1}', '[{"a": 1}] x', '[{"a": 1}]]', '[{"a": 1}],[]', "[1]", "[null]", '["{}"]', '[{}, ""]', '{"a": 1}', '"[{}]"']
READABLE_LETTERS = ['{"id": 5}', '{"id": -3, "token": null, "more": [1]}']
DAMAGED_LETTERS = [None, "", "{}", '{"id": "5"}', '{"id": 5.0}', '{"id": null}', '{"id": 5', '{"id": 5}}', '{"id": 5} x', '[{"id": 5}]', "5"]
READABLE_PRINCIPALS = ["{}", '{"user": [], "group": []}']
DAMAGED_PRINCIPALS = ["", "no json", "[]", '{"user": []', '{"user": []} {}', '"{}"']


def test_unreadable_records(spark):
    lists, letters, who = READABLE_LISTS + [None] + DAMAGED_LISTS, READABLE_LETTERS + DAMAGED_LETTERS, READABLE_PRINCIPALS + DAMAGED_PRINCIPALS
    changes = spark.createDataFrame([(k, 2, text) for k, text in enumerate(lists)] * 2, "seq long, op int, perm_map_list string")
    events = spark.createDataFrame([(k, "dead_letter", text) for k, text in enumerate(letters)] * 2 + [(99, "batch", None)],
                                   "event_id long, kind string, message string")
    ledger = spark.createDataFrame(list(enumerate(who)), "txn_id long, principals_included string")
    got = [tuple(r) for r in quarantine.unreadable(changes, events, ledger).collect()]
    expected = ([("policy_changes", f"{k}:2", text) for k, text in enumerate(lists) if text in DAMAGED_LISTS]
                + [("txn_events", str(k), text) for k, text in enumerate(letters) if text in DAMAGED_LETTERS]
                + [("txn_ledger", str(k), text) for k, text in enumerate(who) if text in DAMAGED_PRINCIPALS])
    assert len(got) == len(expected) and set(got) == set(expected)


def test_text_that_imitates_its_own_mark_is_not_whole(spark):
    row = spark.createDataFrame([("[],0]",)], "text string")
    assert row.select(whole_json("text", "array<string>")).first()[0] is None


@pytest.fixture
def directory(spark):
    return spark.createDataFrame([("here", True), ("off", False), ("unsure", None)], "oid string, account_enabled boolean")


def test_stale_access_is_taken_where_it_begins(spark, directory):
    top = "https://h/c"
    objects = spark.createDataFrame([
        (f"{top}/a", "user::rwx, user:off:r--,user:here:rwx,mask::rwx"),
        (f"{top}/a/x/y", "user:off:rwx,default:group:gone:r-x,servicePrincipal:gone:r--"),
        (f"{top}/a/x/y/z", "group:gone:r--,user:gone:r--"),
        (f"{top}/ab", "user:off:r--,user:unsure:r--"),
        (f"{top}/b", "user:here:r--"), (f"{top}/d", None), (top, "")], "url string, acl string")
    got = {r.url: (r.acentry, r.n_principals, r.n_objects) for r in access.stale_removal(objects, directory).collect()}
    assert got == {
        f"{top}/a": ("user:off,default:user:off", 1, 2), f"{top}/ab": ("user:off,default:user:off", 1, 1),
        f"{top}/a/x/y": ("group:gone,default:group:gone,servicePrincipal:gone,default:servicePrincipal:gone", 2, 2),
        f"{top}/a/x/y/z": ("user:gone,default:user:gone", 1, 1)}


def test_applied_removals_leave_all_other_entries(spark, odd):
    t = Tables(spark, odd)
    work = stale_access_removal(spark, odd)
    ledger = work.select(F.monotonically_increasing_id().alias("txn_id"), F.lit(1).alias("run_id"), F.col("url").alias("storage_url"),
                         "trans_action", "trans_mode", "trans_status", "acentry")
    active = t.directory_entries.where("coalesce(account_enabled, true)")
    before = acls.acl_entries(t.lake_objects).select(*ENTRY, F.col("perm").alias("rwx")).distinct()
    kept = before.join(active, "oid", "left_semi").select(*ENTRY, "rwx")
    after = acls.apply(ledger, t.lake_objects)
    assert before.count() > kept.count()
    assert after.exceptAll(kept).isEmpty() and kept.exceptAll(after).isEmpty()


def test_table_access_counts_what_the_mask_lets_through(spark, directory):
    tables = spark.createDataFrame([(1, "d", "t", "abfs://c@h/d/t/"), (2, "d", "part", "abfs://c@h/d/t/p"), (3, "d", "file", "abfs://c@h/d/t/p/1"),
                                    (4, "d", "view", None)], "tbl_id long, db_name string, tbl_name string, location string")
    root = "https://h/c/d/t"
    objects = spark.createDataFrame([
        (root, True, None, "user:here:rwx"), (f"{root}/0", False, 5, None), (f"{root}x/0", False, 7, "user:here:rwx"),
        (f"{root}/p/1", False, 10, "user:here:rw-,mask::r--"), (f"{root}/p/2", False, None, "user:here:-w-,default:user:off:rwx, group:off:r--")],
        "url string, is_dir boolean, content_length long, acl string")
    names = directory.withColumn("name", F.when(F.col("oid") == "here", " Ann "))
    got = {tuple(r) for r in access.table_access(tables, objects, names).collect()}
    assert got == {(1, "d", "t", "user", "here", "Ann", 3, 1, 1, 10, 0), (1, "d", "t", "group", "off", None, 3, 1, 0, 0, 0),
                   (2, "d", "part", "user", "here", "Ann", 2, 1, 1, 10, 0), (2, "d", "part", "group", "off", None, 2, 1, 0, 0, 0),
                   (3, "d", "file", "user", "here", "Ann", 1, 1, 0, 10, 0)}
