"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

from lakeacl.llm import phrases


def all_phrases(rows, support, longest, covered, top):
    """What ``collocations`` promises, from (lang, text) rows in memory."""
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, lower = lang or "und", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                count[lang].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if a >= support and len(p) > 1}
        hidden = {p[i:i + m] for p, a in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if 100 * a >= covered * f[p[i:i + m]]}
        rows = []
        for p, a in frequent.items():
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in hidden:
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_equals_counting_everything(spark):
    rng = random.Random(4)
    words = ["Été", "no", "on", "ÉTÉ", "x", "a\x00b", "Zürich", "10%", "ok ", "b"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choices(words, [9, 8, 7, 5, 4, 3, 2, 2, 1, 1])[0] + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","])
                                                     for _ in range(rng.randint(0, 60)))) for _ in range(400)]
    rows += [("en", None), (None, None), ("fr", ""), ("en", " \t\n."), ("en", "one Long text " * 20_000)] + [("de", "Same row, same row again")] * 40
    docs = spark.createDataFrame([(lang, text, 1, 2) for lang, text in rows], "lang string, text string, count int, shard int")
    for support, top, shards in ((30, 2000, 10), (30, 7, 1), (4, 50, 3)):
        got = phrases.collocations(docs.repartition(7), support, top=top, shards=shards, bits=20)
        assert sorted(map(tuple, got.collect())) == all_phrases(rows, support, 4, 80, top)
    assert phrases.collocations(docs.limit(0)).isEmpty()


def test_equals_counting_everything_on_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    got = phrases.collocations(docs).collect()
    assert len(got) > 100 and sorted(map(tuple, got)) == all_phrases([(r.lang, r.text) for r in docs.collect()], 30, 4, 80, 2000)
