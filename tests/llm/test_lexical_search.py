"""Search results against scoring every document for every item in plain Python."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np

from lakeacl.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def all_scores(docs, items, k):
    """(item, rank, document, score) from (id, text) rows in memory, by the definition of the score."""
    held = [(doc, terms(text)) for doc, text in docs]
    documents, total = sum(1 for _, t in held if t), sum(len(t) for _, t in held)
    df = Counter(t for _, words in held for t in set(words))
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) for _, text in items for t in terms(text)}
    out = []
    for item, text in set(items):
        found = []
        for doc, words in held:
            count = Counter(words)
            m = 75 + (25 * len(words) * documents) // total
            score = sum(weight[t] * ((1_000_000_000 * count[t]) // (1000 * count[t] + 12 * m)) for t in terms(text))
            if score > 0:
                found.append((-score, doc is not None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def results(spark, docs, items, k, **how):
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                  spark.createDataFrame(items, "item_id long, text string"), k, **how)
    return sorted(map(tuple, found.collect()), key=str)


def test_equals_scoring_everything(spark):
    rng = random.Random(2)
    words = [a + b for a in ("", "É", "é", "Ka", "ka", "7", "zz") for b in ("lo", "Mi", "ñ", "x3", "da")]
    text = lambda n: "".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))])[0] + rng.choice([" ", "-", "\n", "_", "\x00"]) for _ in range(n))
    docs = [(k, text(rng.choice([0, 1, 3, 20, 60, 400]))) for k in range(500)]
    docs += [(900, None), (901, " .,"), (902, text(50_000)), *[(1000 + k, docs[9][1] + " lo ka") for k in range(60)], (None, text(9)), docs[4], docs[4]]
    items = [(k, text(rng.randint(1, 40))) for k in range(25)] + [(90, None), (91, "?"), (92, "nowhere"), (93, "lo lo lo lo Mi"), (3, "ka")]
    expected = all_scores(docs, items, 20)
    assert results(spark, docs, items + items[:2], 20) == expected
    assert results(spark, docs, items, 20, block=7) == expected
    assert results(spark, docs[:30], items, 3) == all_scores(docs[:30], items, 3)
    assert results(spark, [], items, 20) == [] == results(spark, docs, [], 20)


def test_bounds_hold_and_exclude(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    docs = [(k, " ".join(rng.choices(words, [1 / (n + 1) for n in range(3000)], k=rng.randint(5, 300)))) for k in range(300)]
    frame = spark.createDataFrame(docs, "id long, text string").selectExpr("id", "0L as copy", "text")
    corpus = lexical_search.Corpus(300, sum(len(t.split()) for _, t in docs))
    queries = lexical_search.make_queries(frame, [" ".join(docs[k][1].split()[:30]) for k in range(40)], corpus)
    bounds, exact = np.zeros((40, 300)), np.zeros((40, 300))
    for row in lexical_search.build_index(frame).collect():
        bounds[:, row.ids] = queries.bounds(corpus, np.array(row.terms), row.bits, bytes(row.slices))
        exact[:, row.ids] = np.array([queries.score(corpus, docs[doc][1], list(range(40))) for doc in row.ids]).T
    assert (exact <= bounds).all()
    fifth_best = np.sort(exact, axis=1)[:, [-5]]
    assert (bounds >= fifth_best).mean() < 0.1


def test_documents(spark, odd):
    docs, items = (spark.read.parquet(os.path.join(odd, f"{t}.parquet")) for t in ("documents", "benchmark"))
    got = sorted(map(tuple, lexical_search.search(docs, items).collect()), key=str)
    assert got == all_scores([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect() if r.text is not None], 20)
