"""Plan checks: jobs stay in built-in expressions and never fall back to nested-loop joins."""

from __future__ import annotations

import os

import pytest

from lakeacl.plans import ingest, lake, sync

JOBS = [ingest.effective_access, ingest.grant_snapshot, ingest.table_scope_expand, ingest.database_wildcard_expand,
        ingest.catalog_partition_keys, sync.rule_of_maximum, sync.policy_conflict_detect, sync.inflight_abort,
        sync.exact_path_conflicts, lake.acl_apply, lake.acl_modify_recursive, lake.acl_remove_recursive,
        lake.acl_apply_counters, lake.acl_audit, lake.lake_wide_audit, lake.orphan_acl_entries,
        lake.transaction_lifecycle, lake.audit_summary_by_database]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_udf_or_nested_loop(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{job.__name__} plans {bad}"


def test_scans_prune_columns(spark, data_root):
    df = lake.acl_explode(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "content_length" not in plan and "owner" not in plan
