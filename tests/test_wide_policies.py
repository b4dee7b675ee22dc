"""Policies on all databases cost no row for each database and policy. All tables are made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import sys

import pytest

from lakeacl.operators import catalog, grants, policies, transactions
from lakeacl.plans import context, ingest, sync
from lakeacl.sources.tables import SCHEMAS
from test_rows_formed import most_rows

DATABASES, POLICIES = 60, 40
WORK = {"trans_action": "setAccessControlRecursive", "trans_mode": "modify", "storage_url": "https://h/c/d7", "repository_name": "r",
        "run_id": 1, "policy_id": 7}
NAMED = {"url": "https://h/c/d7", "principal_type": "user", "oid": "o7"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out, day = tmp_path_factory.mktemp("wide"), dt.datetime(2024, 1, 1)
    page = {"source_id": 1, "poll_id": 1, "polled_at": day, "repository_name": "r", "repository_type": "hive", "databases": "*", "tables": "*",
            "is_enabled": True}
    rows = {
        "policy_sources": [{"source_id": 1, "status": "live"}],
        "policy_pages": [page | {"id": k, "policy_name": f"p{k}", "perm_map_list": [([f"u{k}", "nobody"], [], ["read"])]} for k in range(POLICIES)]
        + [page | {"id": 99, "policy_name": "p99", "databases": "d7", "perm_map_list": [(["u7"], [], ["write"])]}],
        "hive_dbs": [{"db_id": k, "name": f"d{k}", "db_location_uri": f"abfs://c@h/d{k}"} for k in range(DATABASES)],
        "directory_entries": [{"oid": f"o{k}", "principal_type": "user", "name": f"u{k}"} for k in range(POLICIES)],
        "perm_rules": [{"rule_id": k, "access_name": name, "acl_letter": name[0]} for k, name in enumerate(("read", "write"))],
        "txn_ledger": [WORK | {"txn_id": 1, "trans_type": 1, "trans_status": "Pending", "acentry": "user:o7:r--"},
                       WORK | {"txn_id": 2, "trans_type": 5, "trans_status": "Validate", "trans_mode": "remove", "acentry": "user:o7"},
                       WORK | {"txn_id": 3, "trans_type": 1, "trans_status": "Validate", "acentry": "user:o7:r--"}],
        "hive_tbls": [], "hive_sds": [], "exclusion_rules": []}
    for name, content in rows.items():
        full = [tuple(row.get(c) for c in SCHEMAS[name].names) for row in content]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{out}/{name}.parquet")
    return str(out)


JOBS = {
    ingest.principal_resolve: (POLICIES + 1, {"principal": "u7", "oid": "o7"}),
    ingest.unresolved_principals: (1, {"principal": "nobody", "n_policies": POLICIES}),
    ingest.policy_exclusion_filter: (POLICIES + 1, {"id": 7, "dropped_by": None}),
    ingest.database_location_lookup: (POLICIES + 1, {"id": 99, "db_names": ["d7"], "paths": ["abfs://c@h/d7"], "unknown": []}),
    sync.exact_path_conflicts: (2, {"txn_id": 3, "oid": "o7", "other_policy_id": 99}),
    sync.rule_of_maximum: (1, NAMED | {"rwx": "rw-", "min_policy_id": 7}),
    sync.policy_conflict_detect: (1, NAMED | {"n_policies": 2}),
    sync.conflict_override: (1, NAMED | {"rwx": "rw-"}),
    sync.txn_recalculate: (1, {"txn_id": 3, "acentry": "", "trans_status": "Ignored"}),
    sync.ledger_validation: (3, {"txn_id": 1, "new_status": "Abort"}),
    sync.surviving_grant_restore: (1, NAMED | {"rwx": "rw-"}),
    sync.abort_resync: (1, NAMED | {"rwx": "rw-"}),
    sync.txn_database_listing: (0, None),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_row_for_each_database_and_policy(spark, folder, monkeypatch, job):
    formed = []
    write = context.materialize
    for module in (context, grants, sync, transactions):
        monkeypatch.setattr(module, "materialize", lambda df: formed.append(most_rows(df)) or write(df))
    found = job(spark, folder)
    formed.append(most_rows(found))
    n, row = JOBS[job]
    rows = [r.asDict() for r in found.collect()]
    assert len(rows) == n
    assert row is None or any(row.items() <= r.items() for r in rows)
    assert max(formed) < DATABASES * POLICIES / 2


def test_access_to_all_databases_is_not_shuffled(spark, folder, monkeypatch):
    formed = []
    write = context.materialize
    for name, module in list(sys.modules.items()):
        if name.startswith("lakeacl.") and hasattr(module, "materialize"):
            monkeypatch.setattr(module, "materialize", lambda df: formed.append(most_rows(df)) or write(df))
    found = ingest.effective_access(spark, folder)
    assert most_rows(found, "shuffleRecordsWritten") > 0
    assert max(*formed, most_rows(found, "shuffleRecordsWritten")) < DATABASES * POLICIES / 2
    got = {(r.url, r.oid): (r.principal, r.rwx, r.min_policy_id) for r in found.collect()}
    assert found.count() == len(got) == DATABASES * POLICIES
    assert all(row == (f"u{oid[1:]}", "rw-" if (url, oid) == ("https://h/c/d7", "o7") else "r--", int(oid[1:])) for (url, oid), row in got.items())


def test_lists_with_patterns_are_known_without_a_row_for_each_database(spark):
    staged = spark.createDataFrame([("r", k, f"p{k}", f"gone{k},D*" if k else "none,e*") for k in range(POLICIES)],
                                   "repository_name string, id long, policy_name string, databases string").selectExpr("*", "'hive' repository_type", "'*' tables")
    dbs = spark.createDataFrame([(k, f"d{k}") for k in range(DATABASES)], "db_id long, name string")
    rules = spark.createDataFrame([], SCHEMAS["exclusion_rules"])
    found = policies.exclusion_reasons(staged, dbs, rules)
    assert {r.id: r.dropped_by for r in found.collect()} == {k: None if k else "no_paths" for k in range(POLICIES)}
    assert most_rows(found) < DATABASES * POLICIES / 4


def test_groups_have_places_where_their_scope_does(spark):
    dbs = spark.createDataFrame([(1, "Sales_1", "abfs://c@h/1"), (2, "sales_2", None), (3, "hr", "abfs://c@h/3")], "db_id long, name string, db_location_uri string")
    tbls = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 3, "a"), (3, 4, "c"), (3, 9, "d")], "db_id long, sd_id long, tbl_name string")
    sds = spark.createDataFrame([(1, "abfs://c@h/1/a"), (2, None), (3, "abfs://c@h/2/a"), (4, "abfs://c@h/3/c")], "sd_id long, location string")
    names = ["*", "sales_*", "sales_1", "sales_2", "hr", "hr,sales_2", "h*,gone", "gone", "x*"]
    tables = ["*", "a", "b", "c", "d", "a, c", "c,c", "a,*", "", None]
    groups = spark.createDataFrame([(k, *g) for k, g in enumerate(itertools.product(names, tables, ["Exclusion", "Inclusion"]))],
                                   "group long, db_list string, tables string, table_type string")
    scope = catalog.table_scope(catalog.with_databases(groups, dbs), dbs, tbls, sds, key=["group"])
    want = {r.group for r in scope.collect()}
    assert {r.group for r in catalog.with_places(groups, dbs, tbls, sds).collect()} == want
    assert 0 < len(want) < groups.count()
