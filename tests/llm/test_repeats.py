"""Byte repeats against a brute-force search over small corpora."""

from __future__ import annotations

import random

from lakeacl.llm import repeats


def brute_force(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Every 100-byte string in corpus order; a byte goes if a string over it was seen before."""
    seen, out = set(), []
    for doc, text in sorted(texts, key=lambda x: (x[0] is not None, x[0])):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


def rows_of(spark, texts):
    found = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()),
                  key=lambda x: (x[0] is not None, x[0]))


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["an", "der", "é", "st", "o"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, line = prose(60), prose(18)
    texts = [(k, f"{prose(rng.randint(0, 40))} {shared if k % 3 else shared[20:150]} {prose(25)}") for k in range(40)]
    texts += [(100 + k, prose(10) + line + prose(rng.randint(1, 30)) + line) for k in range(20)]
    texts += [(200, texts[3][1]), (201, texts[3][1][:-1]), (202, "a" * 350), (203, "ab" * 90), (204, "a" * 100), (205, "x" * 99),
              (206, ""), (207, None), (None, texts[5][1])]
    rng.shuffle(texts)
    assert rows_of(spark, texts) == brute_force(texts)
    monkeypatch.setattr(repeats, "CHUNK", 150)  # long texts in parts
    assert rows_of(spark, texts) == brute_force(texts)


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=300))
    assert [r[2] for r in rows_of(spark, [(1, text), (1, text), (2, text), (2, text[:200] + "!")])] == [0, 0, 300, 200]
    assert rows_of(spark, []) == []
