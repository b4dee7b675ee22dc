"""Ingest and sync chained through the ingest's change feed, against the access that each poll's policies grant."""

from __future__ import annotations

import os
from collections import defaultdict

from lakeacl.operators import grants
from lakeacl.plans import jobs


def letters_held(lake, poll_rank):
    """{(principal_type, oid): {url: mask}} of one poll's policies, without any change feed."""
    rows = grants.resolved_grants(lake.grants(poll_rank), lake.t.exclusion_rules, lake.t.directory_entries, lake.t.perm_rules)
    held = defaultdict(dict)
    for r in rows.distinct().collect():
        held[r.principal_type, r.oid][r.url] = held[r.principal_type, r.oid].get(r.url, 0) | r["mask"]
    return held


def at(url, masks):
    parts, mask = url.split("/"), 0
    for n in range(3, len(parts) + 1):
        mask |= masks.get("/".join(parts[:n]), 0)
    return "".join(letter if mask & bit else "-" for letter, bit in (("r", 4), ("w", 2), ("x", 1)))


def test_no_work_without_a_new_poll(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    first = jobs.run_ingest_sync(spark, folder, out)
    again = jobs.run_ingest_sync(spark, folder, out)
    assert first["queued"] > 0 and again["rows"] == 0 and again["run_id"] == first["run_id"] + 1
