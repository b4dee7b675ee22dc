"""Golay keys, near pairs and components against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeacl.llm import simhash
from lakeacl.llm.components import connected_components


def test_every_near_pair_is_found(spark):
    rng = random.Random(4)
    prints = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(12):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    want = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    pairs = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert {tuple(p) for p in pairs} == want
    assert len(pairs) < 3 * len(want)


def test_keys_are_not_broadcast(spark, capsys):
    simhash.near_pairs(spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_equal_brute_force(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 440)] + [(500, 500 + k) for k in range(90)]
    root = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in range(60):
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(root.items())


def test_near_duplicates_and_odd_rows(spark):
    text = " ".join(f"w{k}" for k in range(300))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (4, "other words here"), (7, ""), (6, None), (8, "one"), (8, "one"), (None, "one")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicates(docs)
    named = {(r.doc_id, r.component_id) for r in got.collect()}
    assert got.count() == len(rows)
    assert named == {(5, 3), (3, 3), (9, 3), (4, 4), (7, 6), (6, 6), (8, 8), (None, 8)}
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == simhash.keep_one_each(docs.limit(0)).count() == 0
