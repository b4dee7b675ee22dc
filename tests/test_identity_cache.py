"""The identity cache equals principal resolution run on each poll alone, newest poll winning."""

from __future__ import annotations

import os

import duckdb
import pytest

from lakeacl.plans import ingest
from lakeacl.plans.reference_sql import PRINCIPAL_RESOLVE_SQL
from lakeacl.sources.tables import SCHEMAS, table_path


def resolved_in_poll(folder: str, poll_id: int) -> list[tuple]:
    """Principal resolution over the tables with policy_pages cut to one poll."""
    con = duckdb.connect()
    for name in SCHEMAS:
        where = f" where poll_id = {poll_id}" if name == "policy_pages" else ""
        con.execute(f"create view {name} as select * from read_parquet('{table_path(folder, name)}'){where}")
    return con.execute(PRINCIPAL_RESOLVE_SQL).fetchall()


def brute_force_cache(folder: str) -> dict:
    polls = duckdb.sql(f"select distinct poll_id, polled_at from read_parquet('{table_path(folder, 'policy_pages')}')"
                       ).fetchall()
    newest: dict = {}
    for poll_id, polled_at in polls:
        for principal_type, principal, oid in resolved_in_poll(folder, poll_id):
            if oid is None:
                continue
            key = (principal_type, principal.strip().lower())
            if key not in newest or polled_at > newest[key][0]:
                newest[key] = (polled_at, oid)
    return {key: oid for key, (_, oid) in newest.items()}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_identity_cache_matches_per_poll_resolution(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    rows = ingest.identity_cache_upsert(spark, folder).collect()
    got = {(r.principal_type, r.name): r.oid for r in rows}
    assert len(got) == len(rows)
    assert got == brute_force_cache(folder)
    assert got
