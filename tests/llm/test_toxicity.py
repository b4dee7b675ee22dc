"""Learning from confirmed and unlabelled text only, judged on held-out documents."""

from __future__ import annotations

import random

import numpy as np

from lakeacl.llm import toxicity


def corpus(rng, first, n):
    """Made-up text in which some words count as insults."""
    words = [a + b for a in ("lo", "mi", "ta", "re", "so") for b in ("ran", "del", "vik", "pos", "tum")]
    out = []
    for k in range(n):
        toxic = rng.random() < 0.2
        text = rng.choices(words, k=rng.randint(5, 80)) + (rng.choices(["zornak", "zornaks", "grubble"], k=2) if toxic else [])
        rng.shuffle(text)
        out.append((first + k, " ".join(text), int(toxic)))
    return out


def test_held_out_accuracy(spark):
    rng = random.Random(9)
    known, new = corpus(rng, 0, 800), corpus(rng, 1000, 300)
    docs = spark.createDataFrame([k[:2] for k in known] + [(None, "x"), (5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k[0], k[2]) for k in known[:600]] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = toxicity.score(spark.createDataFrame(new, "doc_id long, text string, toxic int"), model).collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.toxic == 1) for r in scored]) >= 0.95
    odd = toxicity.score(docs.where("text is null or doc_id is null"), model).collect()
    assert len(odd) == 2 and all(0 <= r.toxicity < 0.3 for r in odd)
    untrained = toxicity.train(docs, labels.limit(0))
    assert toxicity.score(docs, untrained).where("toxicity > 0.001").count() == 0


def test_repeated_ids_count_once(spark, monkeypatch):
    known = corpus(random.Random(4), 0, 200)
    docs = spark.createDataFrame([k[:2] for k in known] + [known[0][:2]] * 300, "doc_id long, text string")
    labels = spark.createDataFrame([(k[0], k[2]) for k in known] * 2, "doc_id long, toxic int")
    sizes, fit = [], toxicity.fit_nnpu
    monkeypatch.setattr(toxicity, "fit_nnpu", lambda p, u, prior: sizes.append((len(p), len(u))) or fit(p, u, prior))
    toxicity.train(docs, labels)
    assert sizes == [(sum(k[2] for k in known), len(known))]


def test_risk_never_rewards_overfitting():
    rng = np.random.default_rng(0)
    toxic = rng.random((100, 5)) < [0.9, 0.1, 0.1, 0.1, 0.1]
    mixed = np.vstack([toxic, rng.random((900, 5)) < 0.1])
    weights, bias = toxicity.fit_nnpu(toxic.astype(float), mixed.astype(float), prior=0.1)
    assert weights[0] > 1 and bias < 0 and np.abs(weights[1:]).max() < weights[0]
