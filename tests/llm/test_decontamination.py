"""Benchmark items are found as they are and with other values, but not in clean text."""

from __future__ import annotations

from lakeacl.llm import decontamination

ITEM = "Anna has 12 apples and buys 30 more apples at the market. How many apples does Anna carry home after 2 hours?"


def test_finds_copies_and_changed_values(spark):
    swapped = ITEM.replace("Anna", "Boris").replace("12", "7").replace("30", "1,500").replace("hours", "days")
    uneven = ITEM.replace("Anna has 12", "Boris has 5").replace("buys 30", "buys 5").replace("does Anna", "does Clara")
    docs = [(1, f"Some text before. {ITEM} And after."), (2, f"intro {swapped}"), (3, ITEM.upper()), (4, uneven),
            (5, "Anna has a garden and the market is far from home."), (6, None), (7, ""), (None, ITEM), (8, ITEM), (8, ITEM)]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, tokens int")
    items = spark.createDataFrame([(10, ITEM), (11, "too short"), (12, None), (None, ITEM)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontamination.report(docs, items).collect()}
    assert got == {(1, 10): False, (2, 10): True, (3, 10): False, (None, 10): False, (8, 10): False}
    clean = decontamination.remove_contaminated(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 7]
    assert decontamination.report(docs.limit(0), items).count() == 0
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == 10


def test_finds_items_of_names_and_numbers(spark):
    items = {1: "Which author wrote Emma? A. Jane Austen B. Charles Dickens C. Mark Twain D. Leo Tolstoy", 2: "What is 3 + 4?",
             3: "12 + 30 + 7 + 15 + 8 = 72", 4: "Jane Austen, Charles Dickens, Mark Twain, Leo Tolstoy"}
    docs = [(k, f"Some text before. {text} And after.") for k, text in items.items()]
    docs += [(10 + k, text.upper()) for k, text in items.items()] + [(20, "What is 5 + 6? 12 + 31 + 9 + 15 + 2 = 69, says Jane Austen.")]
    got = decontamination.report(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame([*items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(k + n, k) for k in items for n in (0, 10)}
    assert not any(r.changed for r in got)


def test_numbers_change_independently(spark):
    item = "Anna buys 2 pens in 2 hours and then 12 books for 30 coins. How many things does Anna own now?"
    docs = [(1, item.replace("2 pens", "3 pens").replace("2 hours", "5 hours")), (2, item.replace("12", "7").replace("30", "7")),
            (3, item.replace("does Anna", "does Clara"))]
    got = decontamination.report(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.changed) for r in got} == {(1, True), (2, True)}


def test_one_word_items_remove_nothing(spark):
    docs = spark.createDataFrame([(1, "The capital of France is Paris."), (2, f"Before. {ITEM}"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris"), (2, ITEM)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.report(docs, items).collect()} == {(1, 1), (2, 2)}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {1, 3}
