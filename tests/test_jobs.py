"""The runnable jobs write their tables, and reruns replace only their own partitions."""

from __future__ import annotations

import os
import tempfile

from lakeacl.plans import ingest, jobs, lake, sync


def test_jobs_write_their_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="jobs-")
    first = jobs.run_ingest(spark, folder, out)
    assert first["version"] == 1 and first["images"] == first["policies"] > 0
    assert spark.read.parquet(f"{out}/policies").count() == ingest.policy_ingest(spark, folder).count()
    assert spark.read.parquet(f"{out}/grant_snapshot").count() == ingest.grant_snapshot(spark, folder).count()
    second = jobs.run_ingest(spark, folder, out)
    assert second["version"] == 2 and second["images"] == 0
    assert {r.version for r in spark.read.parquet(f"{out}/ingest_runs").collect()} == {1, 2}

    s1 = jobs.run_sync(spark, folder, out, after=1000, run_id=500)
    s2 = jobs.run_sync(spark, folder, out, after=1000, run_id=500)
    assert s1["rows"] == s2["rows"]
    assert spark.read.parquet(f"{out}/txn_ledger").count() == s1["rows"]
    assert spark.read.text(f"{out}/work_items/run_id=500").count() > 0

    applied = jobs.run_apply(spark, folder, out)
    assert applied["acl_entries"] == lake.acl_apply(spark, folder).count()
    counters = spark.read.parquet(f"{out}/apply_counters")
    assert counters.where("acl_count is null").count() == 0

    got = jobs.run_audit(spark, folder, out, "2026-06-01 09:30:00", lake_wide=True)
    assert got["findings"] == lake.acl_audit(spark, folder).count()
    for _ in range(2):
        jobs.run_audit(spark, folder, out, "2026-06-01 10:30:00")
    assert spark.read.parquet(f"{out}/findings").count() == 2 * got["findings"]
    assert sync.policy_sync(spark, folder, after=1000, run_id=500).count() == s1["rows"]
