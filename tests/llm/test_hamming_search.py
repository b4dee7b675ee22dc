"""Recall against brute force, and rows that take no part."""

from __future__ import annotations

import numpy as np

from lakeacl.llm.hamming_search import nearest


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(30, 24))[rng.integers(0, 30, 1500)] + 0.4 * rng.normal(size=(1500, 24))).astype("float32")
    odd = [(3000, None), (3001, [0.0] * 24), (3002, [None] * 24), (3003, [float("nan")] * 24), (3100, [1.0, 2.0]), (None, [1.0] * 24)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(rows, every=50, k=10, block=400, query_block=10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1500, 50))
    hits = 0
    for query, found in got.items():
        away = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(axis=1))
        assert [r for r, _, _ in sorted(found)] == list(range(1, 11))
        assert all(away[v] == s for _, v, s in found) and [s for _, _, s in sorted(found)] == sorted(s for _, _, s in found)
        away[query] = np.inf
        hits += len(set(np.argsort(away, kind="stable")[:10]) & {v for _, v, _ in found})
    assert hits >= 0.9 * 10 * len(got)


def test_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 1), (0, 2, 2)]
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
