"""Lake jobs form no more rows, and carry no more text, than their results need. All tables are made up for these tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lakeacl.operators import acls

ROOT = "https://h/c"


def most_rows(df, metric: str = "numOutputRows") -> int:
    """The most rows that any step of ``df`` gives, or another ``metric``, apart from tables written before."""
    df.collect()

    def walk(plan) -> int:
        kind, rows = plan.getClass().getSimpleName(), plan.metrics().get(metric)
        inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else [
            plan.children().apply(k) for k in range(plan.children().size())]
        return max([rows.get().value() if rows.isDefined() else 0, *map(walk, inner)])

    return walk(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def directory(spark):
    return spark.createDataFrame([("u1", "ann"), ("u2", "bob")], "oid string, name string")


@pytest.fixture
def ledger(spark):
    rows = [(1, 1, f"{ROOT}/a", "modify", "user:u1:r--"), (2, 1, f"{ROOT}/a/b", "remove", "user:u2")]
    return spark.createDataFrame(rows, "txn_id long, run_id long, storage_url string, trans_mode string, acentry string").withColumns(
        {"trans_action": F.lit(acls.RECURSIVE), "trans_status": F.lit("Pending")})


def test_recursive_removal_forms_rows_for_lost_entries_only(spark, ledger):
    acl = ",".join(f"user:x{k}:r--" for k in range(20))
    objects = spark.createDataFrame([(f"{ROOT}/a/b/{k}", acl + (",user:u2:rw-" if k == 7 else "")) for k in range(300)], "url string, acl string")
    found = acls.remove_recursive(ledger, objects)
    assert [tuple(r) for r in found.collect()] == [(f"{ROOT}/a/b/7", "access", "user", "u2", "rw-")]
    assert most_rows(found) <= 300


def test_counters_form_no_row_for_an_object_and_an_ancestor(spark, ledger):
    objects = spark.createDataFrame([(f"{ROOT}/a/b/c/d/e/{k}", k == 0, None if k < 3 else "") for k in range(400)] + [(f"{ROOT}/a", True, "")],
                                    "url string, is_dir boolean, acl string")
    found = acls.apply_counters(ledger, objects)
    assert {tuple(r) for r in found.collect()} == {(1, 2, 399, 3), (2, 1, 399, 3)}
    assert most_rows(found) <= 401


def test_orphans_carry_no_acl_text_beside_entries(spark, directory):
    objects = spark.createDataFrame([(f"{ROOT}/a", "user:u1:r--,user:gone:-w-"), (f"{ROOT}/b", None)], "url string, acl string")
    found = acls.orphan_entries(objects, directory)
    assert [tuple(r) for r in found.collect()] == [(f"{ROOT}/a", "access", "user", "gone", "-w-")]
    assert not re.search(r"Aggregate \[acl#\d+, scope", found._jdf.queryExecution().optimizedPlan().toString())


def test_work_is_applied_to_entries_without_acl_texts(spark, ledger):
    folders = spark.createDataFrame([(f"{ROOT}/a", True), (f"{ROOT}/a/b", True), (f"{ROOT}/z", True)], "url string, is_dir boolean")
    held = spark.createDataFrame([(f"{ROOT}/{p}", "access", "user", "u2", "rwx") for p in ("a", "a/b", "z")],
                                 "url string, scope string, principal_type string, oid string, perm string")
    got = {(r.url.removeprefix(ROOT), r.oid, r.rwx) for r in acls.apply(ledger, folders, held).collect()}
    assert got == {("/a", "u1", "r--"), ("/a", "u2", "rwx"), ("/a/b", "u1", "r--"), ("/z", "u2", "rwx")}
