"""Line dedup against a brute-force version."""

from __future__ import annotations

import random

from lakeacl.llm.line_dedup import remove_repeated_lines


def brute_force(docs):
    seen, out = set(), []
    for doc, text, size in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        lines = (text or "").split("\n")
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            gone |= {i, i + 1, i + 2} if window in seen else set()
            seen.add(window)
        out.append((doc, "\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text, size))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(2)
    docs = [(k, "\n".join(rng.choices("abcde", k=rng.randint(0, 12))), k) for k in range(60)]
    docs += [(100, None, 1), (None, "a\nb\nc\nd", 2), (101, "", 3), (102, "\n\n\n\n\n", 4), (103, docs[0][1] + "\nend", 5)]
    rng.shuffle(docs)
    # The last column bears a name that the operator uses itself.
    got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string, lines long"))
    assert got.columns == ["doc_id", "text", "lines"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(brute_force(docs), key=repr)


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc\nd")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d")]
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
