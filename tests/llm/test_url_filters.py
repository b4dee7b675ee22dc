"""Block lists as of the time of capture."""

from __future__ import annotations

import datetime as dt

from lakeacl.llm.url_filters import judge


def day(n):
    return dt.datetime(2026, 1, n)


def test_entries_hold_from_addition_to_removal(spark):
    changes = [("spam", "Bad.example", day(5), True), ("spam", "bad.example", day(8), True), ("spam", "bad.example", day(10), False),
               ("spam", "bad.example", day(20), True), ("adult", "ok.example/page", day(1), True), ("spam", "off.example", day(3), False),
               ("spam", None, day(3), True), ("spam", "bad.example", day(5), True)]
    captures = [("http://www.bad.example/x?q=1", day(4), False), ("http://www.bad.example/x?q=1", day(5), True), ("https://u@BAD.example:80", day(9), True),
                ("http://bad.example/", day(10), False), ("http://bad.example/", day(25), True), ("http://notbad.example/", day(9), False),
                ("http://ok.example/page/?a", day(2), True), ("http://ok.example/", day(2), False), ("http://off.example/", day(9), False),
                (None, day(9), False), ("no url", day(9), False), ("http://bad.example/", None, False), ("http://bad.example/", day(25), True)]
    changes = spark.createDataFrame(changes, "list string, entry string, changed_at timestamp, listed boolean")
    rows = spark.createDataFrame(captures, "url string, fetched_at timestamp, entry boolean")
    got = judge(rows, changes).collect()
    assert len(got) == len(captures) and all(r.blocked == r.entry == bool(r.matches) for r in got)
    assert judge(rows, changes.limit(0)).where("blocked").count() == judge(rows.limit(0), changes).count() == 0


def test_lookups_of_one_name_are_spread(spark):
    """Made-up captures that all ask for ``com``, judged as by walking the dated changes of each name."""
    changes = [("spam", f"h{k}.com", day(1 + k % 9), True) for k in range(0, 60, 3)] + [("spam", f"h{k}.com", day(10), False) for k in range(0, 60, 6)]
    captures = [(f"http://www.h{k % 60}.com/{k}", day(1 + k % 20)) for k in range(600)]
    expected = {}
    for url, at in captures:
        past = sorted((when, listed) for _, entry, when, listed in changes if entry == url.split("/")[2][4:] and when <= at)
        expected[url] = bool(past and past[-1][1])
    rows = spark.createDataFrame(captures, "url string, fetched_at timestamp")
    lists = spark.createDataFrame(changes, "list string, entry string, changed_at timestamp, listed boolean")
    for salts in (1, 32):
        assert {r.url: r.blocked for r in judge(rows, lists, salts).collect()} == expected
