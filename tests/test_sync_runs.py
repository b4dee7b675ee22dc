"""Sync runs that break, repeat, stop and resume, on a made-up change feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeacl.operators import changes
from lakeacl.plans import jobs, sync
from lakeacl.sources.tables import SCHEMAS, Tables
from made_up import image, update, write_tables

R, W = [("u1", "read")], [("u1", "read", "write")]
FIRST = [image(1000, 1, 2, 1, R, "a"), image(1000, 2, 2, 2, [("u2", "read")], "b", "t1"), image(1000, 3, 2, 3, [("u3", "write")], "a")]
SECOND = [*update(11, 1, (R, "a"), (W, "a")), image(1001, 12, 1, 3, [("u3", "write")], "a"), image(1001, 13, 2, 4, [("u1", "write")], "b")]
THIRD = [*update(21, 2, ([("u2", "read")], "b", "t1"), ([("u2", "read")], "b", "t1,t3"), version=1002), image(1002, 22, 1, 4, [("u1", "write")], "b")]


def rows_of(df):
    return sorted(tuple(r[c] for c in df.columns if c not in ("last_updated", "date_entered")) for r in df.collect())


def test_a_broken_run_leaves_nothing_behind(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, FIRST + SECOND)
    recorded = Tables(spark, folder).txn_ledger
    for out in ("whole", "broken"):
        assert jobs.run_sync(spark, folder, f"{tmp_path}/{out}", upto=1000)["checkpoint"] == 1000
    whole = jobs.run_sync(spark, folder, f"{tmp_path}/whole")
    assert whole["run_id"] == 2 and whole["after"] == 1000 and whole["checkpoint"] == 1001 and whole["queued"] > 0
    out, before = f"{tmp_path}/broken", rows_of(jobs.ledger_state(recorded, f"{tmp_path}/broken"))
    work = spark.read.parquet(f"{tmp_path}/whole/txn_ledger/sync_run=2")
    for name in ("synced_policies", "txn_ledger", "work_items", "runs"):
        with monkeypatch.context() as patch:
            # The work that the run decides is known by now; only writing it matters here.
            patch.setattr(sync, "sync_states", lambda *_: work)
            for writer in ("append_run", "write_messages"):
                def failing(df, path, *rest, write=getattr(jobs, writer)):
                    if f"/{name}" in path:
                        # What a task that died while writing leaves.
                        (tmp_path / "broken" / name / "run_id=2" / "_temporary").mkdir(parents=True, exist_ok=True)
                        raise OSError("lost")
                    write(df, path, *rest)
                patch.setattr(jobs, writer, failing)
            with pytest.raises(OSError, match="lost"):
                jobs.run_sync(spark, folder, out)
        assert rows_of(jobs.ledger_state(recorded, out)) == before
    assert jobs.run_sync(spark, folder, out) == whole
    for table in ("txn_ledger", "work_items"):
        read = spark.read.text if table == "work_items" else spark.read.parquet
        assert rows_of(read(f"{out}/{table}")) == rows_of(read(f"{tmp_path}/whole/{table}"))
    ledger = jobs.ledger_state(recorded, out)
    assert ledger.count() == ledger.select("txn_id").distinct().count() > len(before)
    idle = jobs.run_sync(spark, folder, out)
    assert (idle["run_id"], idle["after"], idle["checkpoint"], idle["rows"]) == (3, 1001, 1001, 0)
    newest = changes.latest_checkpoint(jobs.committed_runs(spark, out)).first()
    assert (newest.application, newest.run_id, newest.checkpoint) == ("policy_sync", 3, 1001)


def test_a_damaged_table_is_not_taken_for_a_first_run(spark, tmp_path):
    (tmp_path / "runs").mkdir()
    (tmp_path / "runs" / "part-0.parquet").write_bytes(b"no parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.committed_runs(spark, str(tmp_path)).collect()


def test_the_stream_resumes_and_drops_repeats(spark, tmp_path):
    def deliver(folder, number, images):
        full = [tuple(r.get(c) for c in SCHEMAS["policy_changes"].names) for r in images]
        spark.createDataFrame(full, SCHEMAS["policy_changes"]).coalesce(1).write.mode("append").parquet(f"{folder}/policy_changes.parquet")

    results = {}
    for name, repeats in (("unbroken", []), ("stopped", FIRST + SECOND[:1])):
        folder = str(tmp_path / name)
        write_tables(spark, folder, [])
        deliver(folder, 1, FIRST)
        if repeats:
            sync.incremental_sync_stream(spark, folder, state=f"{folder}/state")
        deliver(folder, 2, repeats + SECOND)
        work = sync.incremental_sync_stream(spark, folder, max_files=None if repeats else 2, state=f"{folder}/state")
        results[name] = sorted((r.storage_url, r.trans_mode, r.acentry, r.trans_type, r.trans_status) for r in work.collect())
    assert results["stopped"] == results["unbroken"] and len(results["stopped"]) > 4
