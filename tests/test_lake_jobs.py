"""ACL work, batching, the lifecycle fold and the audits against brute-force Python versions.

Each brute-force version loops over the rows of the sf0.001 tables (and a few made-up
rows) exactly as the definition reads; the Spark jobs must give the same sets.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from lakeacl.operators import acls, ledger
from lakeacl.sources.tables import Tables

RUNNABLE = {"Pending", "Queued", "De-queued", "InProgress"}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def tables(spark, small):
    t = Tables(spark, small)
    return {"ledger": t.txn_ledger.collect(), "objects": t.lake_objects.collect(), "events": t.txn_events.collect(),
            "t": t}


def parse(text):
    out = []
    for pos, raw in enumerate((text or "").split(",") if text is not None else []):
        e = raw.strip()
        parts = e.split(":")
        scope = "access"
        if parts and parts[0] == "default":
            scope, parts = "default", parts[1:]
        if len(parts) in (2, 3) and parts[0] in ("user", "group") and parts[1] != "":
            out.append((pos, e, scope, parts[0], parts[1], parts[2] if len(parts) == 3 else None))
    return out


def reaches(item_url, url, recursive):
    return url == item_url or (recursive and url.startswith(item_url + "/"))


def brute_apply(ledger_rows, objects):
    items = [r for r in ledger_rows if r.trans_status in RUNNABLE and r.storage_url is not None
             and (r.acentry or "").strip() != ""]
    items.sort(key=lambda r: (r.run_id, r.storage_url.count("/"), 0 if r.trans_mode == "remove" else 1, r.txn_id))
    result = set()
    for o in objects:
        state = {(s, t, oid): p for _, _, s, t, oid, p in parse(o.acl)}
        for it in items:
            if not reaches(it.storage_url, o.url, it.trans_action == "setAccessControlRecursive"):
                continue
            for _, _, s, t, oid, p in parse(it.acentry):
                if it.trans_mode == "remove":
                    state.pop(("access", t, oid), None)
                    state.pop(("default", t, oid), None)
                elif p is not None and (s == "access" or o.is_dir):
                    state[(s, t, oid)] = p
        result |= {(o.url, s, t, oid, p) for (s, t, oid), p in state.items()}
    return result


def test_apply_matches_brute_force(tables):
    t = tables["t"]
    got = {tuple(r) for r in acls.apply(t.txn_ledger, t.lake_objects).collect()}
    assert got == brute_apply(tables["ledger"], tables["objects"])


def test_modify_remove_and_single_match_brute_force(tables):
    t, rows, objects = tables["t"], tables["ledger"], tables["objects"]
    pend = [r for r in rows if r.trans_status == "Pending" and r.storage_url is not None]
    rec_mod = sorted([r for r in pend if r.trans_action == "setAccessControlRecursive" and r.trans_mode == "modify"],
                     key=lambda r: (r.run_id, r.storage_url.count("/"), r.txn_id))
    want = {}
    for o in objects:
        for it in rec_mod:
            if reaches(it.storage_url, o.url, True):
                for _, _, s, ty, oid, p in parse(it.acentry):
                    if p is not None and (s == "access" or o.is_dir):
                        want[(o.url, s, ty, oid)] = p
    got = {(r.url, r.scope, r.principal_type, r.oid): r.rwx for r in acls.modify_recursive(t.txn_ledger, t.lake_objects).collect()}
    assert got == want

    rec_rm = [r for r in pend if r.trans_action == "setAccessControlRecursive" and r.trans_mode == "remove"]
    want_rm = set()
    for o in objects:
        named = {(ty, oid) for it in rec_rm if reaches(it.storage_url, o.url, True)
                 for _, _, _, ty, oid, _ in parse(it.acentry)}
        want_rm |= {(o.url, s, ty, oid, p) for _, _, s, ty, oid, p in parse(o.acl) if (ty, oid) in named}
    assert {tuple(r) for r in acls.remove_recursive(t.txn_ledger, t.lake_objects).collect()} == want_rm

    by_url = {o.url: o for o in objects}
    single = sorted([r for r in pend if r.trans_action == "setAccessControl" and r.storage_url in by_url],
                    key=lambda r: (r.run_id, r.txn_id))
    want_single = {}
    for it in single:
        for _, _, s, ty, oid, p in parse(it.acentry):
            if p is not None and (s == "access" or by_url[it.storage_url].is_dir):
                want_single[(it.storage_url, s, ty, oid)] = p
    got_single = {(r.url, r.scope, r.principal_type, r.oid): r.rwx
                  for r in acls.set_single(t.txn_ledger, t.lake_objects).collect()}
    assert got_single == want_single


def test_counters_match_brute_force(tables):
    t, objects = tables["t"], tables["objects"]
    want = {}
    for it in tables["ledger"]:
        if it.trans_status in RUNNABLE and it.storage_url is not None and (it.acentry or "").strip():
            hit = [o for o in objects if reaches(it.storage_url, o.url, it.trans_action == "setAccessControlRecursive")]
            want[it.txn_id] = (sum(o.is_dir for o in hit), sum(not o.is_dir for o in hit),
                               sum(o.acl is None for o in hit))
    got = {r.txn_id: (r.dirs, r.files, r.failures) for r in acls.apply_counters(t.txn_ledger, t.lake_objects).collect()}
    assert got == want


def test_batch_resume_matches_brute_force(tables):
    t, objects, size = tables["t"], tables["objects"], 7
    tokens = {}
    for e in sorted({e.event_id: e for e in tables["events"]}.values(), key=lambda e: e.event_id):
        if e.kind == "batch":
            tokens[e.txn_id] = e.token
    want = set()
    for it in tables["ledger"]:
        if (it.trans_status in ("Pending", "InProgress") and it.trans_action == "setAccessControlRecursive"
                and it.storage_url is not None):
            tok = tokens.get(it.txn_id)
            urls = sorted((o.url for o in objects if reaches(it.storage_url, o.url, True)
                           and (tok is None or o.url > tok)), key=lambda u: u.encode("utf-8"))
            for b in range(0, len(urls), size):
                chunk = urls[b:b + size]
                want.add((it.txn_id, b // size, len(chunk), b + len(chunk), chunk[-1]))
    got = {tuple(r) for r in acls.batch_resume(t.txn_ledger, t.txn_events, t.lake_objects, size=size,
                                                partitions=5).collect()}
    assert got == want


def brute_lifecycle(ledger_rows, events):
    ids = {r.txn_id for r in ledger_rows}
    by_txn = defaultdict(list)
    for e in {e.event_id: e for e in events}.values():
        if e.txn_id in ids:
            by_txn[e.txn_id].append(e)
    out = {}
    for r in ledger_rows:
        status, count, token, files = r.trans_status, r.acl_count, r.continuation_token, 0
        evs = sorted(by_txn[r.txn_id], key=lambda e: e.event_id)
        for e in evs:
            if e.kind == "dequeued":
                if status not in ("Abort", "Aborted"):
                    status = "De-queued"
            elif e.kind == "batch":
                if status != "Abort":
                    status = "InProgress"
                files += e.files or 0
                count, token = files, e.token
            elif e.kind == "abort":
                status = "Abort"
            elif e.kind == "result":
                if status == "Abort":
                    status = "Aborted"
                elif e.result is None:
                    status = "Warning"
                elif e.result > 0:
                    status, count = "Done", e.result
                elif e.result == 0:
                    status, count = "Warning", 0
                elif e.result == -4:
                    status = "Aborted"
                else:
                    status = "Error"
            elif e.kind == "dead_letter":
                status = "Poisoned"
        out[r.txn_id] = (status, count, token, len(evs), max((e.event_at for e in evs if e.event_at is not None), default=None))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_lifecycle_matches_replay(spark, data_root, folder_name):
    t = Tables(spark, os.path.join(data_root, folder_name))
    want = brute_lifecycle(t.txn_ledger.collect(), t.txn_events.collect())
    got = {r.txn_id: (r.trans_status, r.acl_count, r.continuation_token, r.n_events, r.last_event_at)
           for r in ledger.lifecycle(t.txn_ledger, t.txn_events).collect()}
    assert got == want


def test_lifecycle_edge_sequences(spark):
    # Made-up ledger rows and events covering abort, late results and re-deliveries.
    led = spark.createDataFrame([
        (1, "Pending", None, None), (2, "Abort", 5, "t0"), (3, "Aborted", None, None), (4, "Queued", 3, "x"),
        (5, "InProgress", 9, "k")],
        "txn_id long, trans_status string, acl_count long, continuation_token string")
    ev = [(1, 1, "dequeued", None, None, None), (2, 1, "batch", 10, "a", None), (3, 1, "abort", None, None, None),
          (4, 1, "batch", 5, "b", None), (5, 1, "result", None, None, 12), (6, 1, "dequeued", None, None, None),
          (7, 2, "dequeued", None, None, None), (8, 2, "result", None, None, 4),
          (9, 3, "dequeued", None, None, None), (10, 4, "result", None, None, -4),
          (11, 4, "dequeued", None, None, None), (12, 4, "batch", None, "z", None),
          (13, 5, "result", None, None, 3), (14, 5, "dead_letter", None, None, None),
          (15, 5, "dequeued", None, None, None), (15, 5, "dequeued", None, None, None),
          (16, 99, "abort", None, None, None)]
    events = spark.createDataFrame([(i, t, None, k, f, tok, res, None, 1) for i, t, k, f, tok, res in ev],
                                   "event_id long, txn_id long, event_at timestamp, kind string, files long, "
                                   "token string, result long, message string, delivery int")
    want = brute_lifecycle(led.collect(), events.collect())
    got = {r.txn_id: (r.trans_status, r.acl_count, r.continuation_token, r.n_events, r.last_event_at)
           for r in ledger.lifecycle(led, events).collect()}
    assert got == want
