"""Toxicity scores from non-negative positive-unlabelled learning.

Only confirmed toxic documents serve as labelled examples; everything else is unlabelled and
may hold toxic text too. The risk of the unlabelled part taken as clean is therefore reduced
by what the toxic share of it (the class prior) adds, and kept from falling below zero, which
is what stops a flexible model from fitting the toxic documents among the unlabelled ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.llm.rows import hash_sample
from lakeacl.session import materialize

WORD = re.compile(r"[^\W\d_]+")
#: Besides whole words, their beginnings of these lengths are features, so that inflected forms count together.
STEMS = (4, 5, 6, 7)
#: Factor on the learned weights.
SHARPNESS = 3.0


def features(text: str) -> set[str]:
    """Distinct lower-case words of a text and their beginnings (marked by a final ``*``)."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over the presence of ``weights``' features."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        words = set(WORD.findall(text.lower()))
        get = self.weights.get
        found = {w: get(w, 0.0) for w in words}
        for n in STEMS:
            for stem in {w[:n] for w in words if len(w) >= n}:
                found[stem + "*"] = get(stem + "*", 0.0)
        return float(logistic(self.bias + sum(found.values())))


def logistic(z):
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_nnpu(confirmed: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 200, rate: float = 0.2,
             decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative PU risk with logistic loss, by Adam over all rows.

    Risk: prior * E_p[l(+)] + max(0, E_u[l(-)] - prior * E_p[l(-)]). While the second part is
    negative, its gradient is followed upwards instead.
    """
    weights = np.zeros(confirmed.shape[1] + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        zp, zu = (x @ weights[:-1].astype(x.dtype) + weights[-1] for x in (confirmed, unlabelled))
        clean = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        sign = 1.0 if clean >= 0 else -1.0
        gp = (prior * (logistic(zp) - 1) * (clean >= 0) - sign * prior * logistic(zp)) / len(zp)
        gu = sign * logistic(zu) / len(zu)
        gradient = np.append(gp.astype(confirmed.dtype) @ confirmed + gu.astype(unlabelled.dtype) @ unlabelled, gp.sum() + gu.sum())
        gradient[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    # The risk is flat once the toxic documents stand apart, so the learned weights order texts
    # well but leave scores near the middle. Sharpen them, and let the unlabelled scores average
    # to the prior, which on few examples the correction alone does not ensure.
    weights *= SHARPNESS
    low, high = -200.0, 200.0
    away = unlabelled @ weights[:-1].astype(unlabelled.dtype)
    for _ in range(60):
        bias = (low + high) / 2
        low, high = (bias, high) if logistic(away + bias).mean() < prior else (low, bias)
    return weights[:-1], bias


def train(docs: DataFrame, labels: DataFrame, max_confirmed: int = 4000, max_unlabelled: int = 8000,
          max_features: int = 1500) -> ToxicityModel:
    """Fit the model to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most about ``max_confirmed`` documents with toxic = 1 and ``max_unlabelled`` documents of
    any kind are read, picked by a hash of their id; of rows that share an id, one counts. The class prior is the toxic share of the
    labels. Features are the words and word beginnings found in at least 2% of the confirmed
    documents for which the prior leaves at most half of their unlabelled uses to clean text,
    the ``max_features`` strongest. Without confirmed documents every text scores 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return ToxicityModel({}, -40.0)
    prior = min(0.9, toxic / total)
    ids = docs.where("doc_id is not null").select("doc_id")
    sample = (hash_sample(known.where("toxic = 1").select("doc_id"), "doc_id", max_confirmed, seed=1)
              .withColumn("confirmed", F.lit(True))
              .union(hash_sample(ids, "doc_id", max_unlabelled, seed=2).distinct().withColumn("confirmed", F.lit(False))))
    # The sample's ids are bounded by the two parameters, so they may be sent to every task.
    texts = materialize(docs.join(F.broadcast(sample), "doc_id").groupBy("doc_id", "confirmed").agg(F.max("text").alias("text"))
                        .select("confirmed", "text"))
    sizes = {row["confirmed"]: row["count"] for row in texts.groupBy("confirmed").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return ToxicityModel({}, -40.0)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for confirmed, text in zip(batch.column("confirmed").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = sorted(features(text or ""))
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([confirmed] * len(words), pa.bool_())],
                                                 names=["feature", "confirmed"])

    share = {kind: F.count_if(F.col("confirmed") == kind) / sizes[kind] for kind in (True, False)}
    common = (texts.mapInArrow(spread, "feature string, confirmed boolean").groupBy("feature")
              .agg(share[True].alias("p"), share[False].alias("u"))
              .where((F.col("p") >= 0.02) & (F.col("p") * sizes[True] >= 3) & (prior * F.col("p") > 0.5 * F.col("u"))
                     # Seven standard errors above the unlabelled share, as chance offers very many words.
                     & (F.pow(F.col("p") - F.col("u"), 2) * sizes[True] > 49 * F.col("u")))
              .orderBy(F.desc(F.col("p") - F.col("u")), "feature").limit(max_features))
    names = [row["feature"] for row in common.collect()]
    places = {name: k for k, name in enumerate(names)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sorted(places[f] for f in features(text or "") if f in places) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("confirmed"), pa.array(rows, pa.list_(pa.int32()))],
                                             names=["confirmed", "found"])

    tables = {kind: np.zeros((sizes[kind], len(names)), dtype=np.float32) for kind in (True, False)}
    filled = {True: 0, False: 0}
    for confirmed, found in texts.mapInArrow(encode, "confirmed boolean, found array<int>").collect():
        tables[confirmed][filled[confirmed], found] = 1
        filled[confirmed] += 1
    weights, bias = fit_nnpu(tables[True], tables[False], prior)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights, strict=True) if w}, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``toxicity``: 0 to 1, higher for text more likely toxic.

    Null and empty texts get the score of a text without any feature; all rows stay.
    """

    @F.pandas_udf("double")
    def toxicity(texts):
        return texts.fillna("").map(model.score).astype("float64")

    return docs.withColumn("toxicity", toxicity(F.col("text").cast("string")))
