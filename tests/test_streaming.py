"""Streaming jobs equal their batch versions across micro-batch splits and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from compare import spark_rows
from lakeacl.operators import ledger
from lakeacl.sources.tables import Tables, table_path
from lakeacl.streaming import events as streams


def _write_chunks(spark, folder, names, out_dir):
    """Writes the event log as several files in shuffled order, repeating some events."""
    table = pq.read_table(table_path(folder, "txn_events"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    parts = [order[i::4] for i in range(4)]
    parts.append(order[: n // 10])
    for name, idx in zip(names, parts):
        pq.write_table(table.take(pa.array(idx)), os.path.join(out_dir, name))


def test_lifecycle_stream_equals_batch_across_restart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    src = tempfile.mkdtemp(prefix="events-")
    state = tempfile.mkdtemp(prefix="state-")
    names = [f"part-{i}.parquet" for i in range(5)]
    staging = tempfile.mkdtemp(prefix="staging-")
    _write_chunks(spark, folder, names, staging)
    for name in names[:2]:
        os.rename(os.path.join(staging, name), os.path.join(src, name))
    streams.start_lifecycle(spark, src, state, max_files=1).awaitTermination()
    for name in names[2:]:
        os.rename(os.path.join(staging, name), os.path.join(src, name))
    streams.start_lifecycle(spark, src, state, max_files=1).awaitTermination()
    t = Tables(spark, folder)
    got = spark_rows(streams.lifecycle_state(spark, t.txn_ledger, state))
    want = spark_rows(ledger.lifecycle(t.txn_ledger, t.txn_events))
    assert got == want
    assert len(os.listdir(os.path.join(state, "updates"))) >= 5


def test_dead_letter_stream_equals_batch(spark, data_root):
    folder = os.path.join(data_root, "odd")
    src = tempfile.mkdtemp(prefix="events-")
    state = tempfile.mkdtemp(prefix="state-")
    names = [f"part-{i}.parquet" for i in range(5)]
    _write_chunks(spark, folder, names, src)
    streams.start_dead_letters(spark, src, state, max_files=2).awaitTermination()
    t = Tables(spark, folder)
    got = spark_rows(streams.dead_letter_state(spark, t.txn_ledger, state))
    want = spark_rows(ledger.dead_letter_reprocess(t.txn_ledger, t.txn_events))
    assert got == want
