"""Waves of ACL work against a plain comparison of all pairs of work items."""

from __future__ import annotations

import random

from lakeacl.operators import schedule
from lakeacl.plans import jobs
from lakeacl.sources.tables import Tables

ROOT = "https://h/c"
COLUMNS = "txn_id long, run_id long, storage_url string, trans_action string, trans_mode string, acentry string, trans_status string"
RECURSIVE, SINGLE = "setAccessControlRecursive", "setAccessControl"


def by_pairs(rows):
    """{txn_id: (wave, depends_on)}, looking at every earlier item of each one."""
    runnable = {r[0]: r for r in rows if r[6] in ("Pending", "Queued", "De-queued", "InProgress") and r[2] is not None and (r[5] or "").strip()}
    items = sorted(runnable.values(), key=lambda r: (r[1], r[2].count("/"), r[4] != "remove", r[0]))
    named = {r[0]: {tuple(e.strip().removeprefix("default:").split(":")[:2]) for e in r[5].split(",")} for r in items}
    out = {}
    for n, (txn, _, url, action, *_) in enumerate(items):
        best = (-1, None)
        for other, _, there, how, *_ in items[:n]:
            meet = url == there or (how == RECURSIVE and url.startswith(f"{there}/")) or (action == RECURSIVE and there.startswith(f"{url}/"))
            if meet and named[txn] & named[other] and out[other][0] >= best[0]:
                best = (out[other][0], other)
        out[txn] = (best[0] + 1, best[1])
    return out


def test_waves_of_random_work(spark):
    draw = random.Random(5)
    places = [ROOT, *(f"{ROOT}/{a}" for a in ("x", "y", "xy")), *(f"{ROOT}/{a}/{b}" for a in ("x", "y") for b in "pq"), f"{ROOT}/x/p/deep", None]
    rows = []
    for txn in range(1, 401):
        who = draw.sample(["user:u1", "user:u2", "group:u1", "user:u3", "user:u4", "user:u5"], draw.choice((1, 1, 1, 2)))
        mode = draw.choice(("remove", "modify"))
        text = ", ".join(draw.choice(("", "default:")) + w + (":r-x" if mode == "modify" else "") for w in who)
        rows.append((txn, draw.randint(1, 12), draw.choice(places), draw.choice((RECURSIVE, RECURSIVE, SINGLE)), mode,
                     draw.choice((text,) * 8 + ("", " ", None)), draw.choice(("Pending", "Queued", "De-queued", "InProgress", "Done"))))
    rows += [(1000 + k, 20, f"{ROOT}/x", RECURSIVE, "modify", "user:u9:r--", "Queued") for k in range(60)]
    got = schedule.waves(spark.createDataFrame(rows + rows[:5], COLUMNS)).collect()
    expected = by_pairs(rows)
    assert len(got) == len(expected) and {r.txn_id: (r.wave, r.depends_on) for r in got} == expected
    assert max(r.wave for r in got) >= 59


def test_no_work(spark):
    assert schedule.waves(spark.createDataFrame([], COLUMNS)).isEmpty()


def test_the_ledger_names_what_each_item_waits_for(spark, sf001, tmp_path):
    out, recorded = str(tmp_path), Tables(spark, sf001).txn_ledger
    first = jobs.run_schedule(spark, sf001, out)
    assert first["waves"] > 1 and first["changed"] > 0
    names = COLUMNS.replace(" long", "").replace(" string", "").split(", ")
    expected = by_pairs([tuple(r) for r in recorded.select(*names).collect()])
    ledger = jobs.ledger_state(recorded, out)
    assert ledger.count() == recorded.count()
    assert {r.txn_id: r.depends_on for r in ledger.collect() if r.txn_id in expected} == {txn: other for txn, (_, other) in expected.items()}
    assert jobs.run_schedule(spark, sf001, out)["changed"] == 0
