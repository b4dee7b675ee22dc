"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a question with other values in it
has the same template. Documents and benchmark items meet on hashed windows of five template
words. Where most windows of an item turn up in a document, the values in the placeholders
are compared: a re-parameterised copy replaces each name by one other name throughout. Each
number and unit is a parameter of its own, so equal ones may become different and the reverse.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.llm.rows import keyed, public_id
from lakeacl.session import materialize

WINDOW = 5
#: Words that measure a number; signs for money, percent and degrees count as units too.
UNITS = """mm cm km kg mg ml lb lbs oz ft mph kmh inch inches foot feet yard yards mile miles metre metres meter meters
gram grams kilogram kilograms litre litres liter liters second seconds minute minutes hour hours day days week weeks
month months year years cent cents dollar dollars euro euros pound pounds percent degree degrees""".split()

#: Words, numbers with their separators, and unit signs.
TOKENS = r"regexp_extract_all(text, '\\p{L}+|\\p{N}+(?:[.,:]\\p{N}+)*|[%$€£°]', 0)"
#: 1 for a number, 2 for a name (a word in mixed case, such as any capitalised one), 3 for a unit, else the word's hash.
CODES = f"""transform(tokens, w -> CASE
    WHEN w <> lower(w) THEN CASE WHEN w <> upper(w) THEN 2L ELSE xxhash64(lower(w)) END
    WHEN w IN ({", ".join(map(repr, UNITS))}, '%', '$', '€', '£', '°') THEN 3L
    WHEN ascii(w) BETWEEN 48 AND 57 OR ascii(w) > 127 AND w = upper(w) THEN 1L ELSE xxhash64(w) END)"""
HASHES = f"""transform(sequence(0, size(codes) - {WINDOW}), i -> xxhash64({", ".join(f"codes[i + {k}]" for k in range(WINDOW))}))"""


def windows(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns``, place ``pos`` and ``window`` hash of every template window of ``text``."""
    return (rows.withColumn("tokens", F.expr(TOKENS)).withColumn("codes", F.expr(CODES))
            .where(f"size(codes) >= {WINDOW}").select(*columns, F.posexplode(F.expr(HASHES)).alias("pos", "window")))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.where("item_id is not null and text is not null").select(F.col("item_id").alias("item"), "text").distinct()


def benchmark_index(benchmark: DataFrame) -> DataFrame:
    """``item``, ``lowered``, ``place``, ``window``, the item's values there and its number of windows ``total``.

    Items are indexed as they are and in lower case, which finds copies in other case; each
    version has its own ``total``. Windows of which fewer than two words are left between
    placeholders match too much text and are no evidence. A version that keeps less than half
    of the item's places is left out for the same reason.
    """
    items = benchmark_items(benchmark).withColumn("lowered", F.lit(False))
    items = items.union(items.where("text <> lower(text)").select("item", F.lower("text"), F.lit(True)))
    items = items.withColumn("tokens", F.expr(TOKENS)).withColumn("codes", F.expr(CODES)).where(f"size(codes) >= {WINDOW}")
    out = items.select("item", "lowered", "tokens", "codes", F.posexplode(F.expr(HASHES)).alias("place", "window"))
    out = (out.withColumn("values", F.expr(f"slice(tokens, place + 1, {WINDOW})"))
           .withColumn("kinds", F.expr(f"slice(codes, place + 1, {WINDOW})"))
           .where(F.expr("size(filter(kinds, c -> c NOT IN (1L, 2L, 3L))) >= 2"))
           .select("item", "lowered", "place", "window", "values", "kinds"))
    total = out.groupBy("item", "lowered").agg(F.count_distinct("place").alias("total"))
    places = out.groupBy("item").agg(F.count_distinct("place").alias("places"))
    return out.join(total.join(places, "item").where("2 * total >= places").drop("places"), ["item", "lowered"])


def value_windows(rows: DataFrame, *columns: str, lengths: list[int]) -> DataFrame:
    """``columns``, place ``pos`` and ``window`` hash of the words themselves, in lower case, for windows of each length."""
    words = rows.withColumn("words", F.expr(TOKENS.replace("(text,", "(lower(text),")))
    each = [words.where(F.size("words") >= n).select(*columns, F.posexplode(F.expr(
        f"transform(sequence(1, size(words) - {n - 1}), i -> xxhash64(slice(words, i, {n})))")).alias("pos", "window"))
        for n in lengths]
    return functools.reduce(DataFrame.union, each)


def value_copies(rows: DataFrame, benchmark: DataFrame, index: DataFrame, share: float) -> DataFrame | None:
    """Copies of the items that have no template: short ones, and those made mostly of numbers and names.

    Their own words are compared, in any case; None if there are no such items.
    """
    items = benchmark_items(benchmark).join(index.where("not lowered"), "item", "left_anti")
    items = materialize(items.withColumn("n", F.least(F.size(F.expr(TOKENS)), F.lit(WINDOW))).where("n > 0"))
    lengths = sorted(n for n, in items.select("n").distinct().collect())
    if not lengths:
        return None
    parts = functools.reduce(DataFrame.union, [value_windows(items.where(F.col("n") == n), "item", lengths=[n]) for n in lengths])
    parts = parts.join(parts.groupBy("item").agg(F.count_distinct("pos").alias("total")), "item").withColumnRenamed("pos", "place")
    return (value_windows(rows, "id", "copy", lengths=lengths).drop("pos").distinct().join(parts, "window")
            .groupBy("id", "copy", "item").agg((F.count_distinct("place") / F.first("total")).alias("coverage"))
            .where(F.col("coverage") >= share).withColumn("changed", F.lit(False)))


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values: one row for each (document, item).

    Columns: ``id`` and ``copy`` of the document, ``item_id``, ``coverage`` (share of the
    item's windows found, at least ``share``) and ``changed`` (whether values were replaced).
    Null texts hold nothing. Items without an id match nothing. Items of fewer than five words,
    or mostly of numbers and names, are found only with their own values. Repeated rows on
    either side count once.
    """
    index = materialize(benchmark_index(benchmark))
    rows = keyed(docs).select("id", "copy", "text")
    # Only hashes meet here. Spark sends the index to every task if it is small, and otherwise shuffles both sides.
    likely = materialize(
        windows(rows, "id", "copy").join(index.select("item", "lowered", "place", "window", "total").distinct(), "window")
        .groupBy("id", "copy", "item", "lowered").agg(F.count_distinct("place").alias("found"), F.first("total").alias("total"))
        .where(F.col("found") >= share * F.col("total")).select("id", "copy", "item", "lowered"))
    held = rows.join(likely.select("id", "copy").distinct(), ["id", "copy"]).dropDuplicates(["id", "copy"])
    held = held.withColumn("tokens", F.expr(TOKENS)).withColumn("codes", F.expr(CODES))
    found = (held.select("id", "copy", "tokens", F.posexplode(F.expr(HASHES)).alias("pos", "window"))
             .withColumn("here", F.expr(f"slice(tokens, pos + 1, {WINDOW})")).drop("tokens")
             .join(index, "window").join(likely, ["id", "copy", "item", "lowered"], "left_semi"))
    slots = F.expr("""filter(zip_with(arrays_zip(values, kinds), here, (v, h) ->
        CASE WHEN v.kinds IN (1L, 2L, 3L) THEN struct(v.values AS was, h AS now, v.kinds = 2L AS name) END), s -> s IS NOT NULL)""")
    aligned = (found.withColumn("slots", slots).groupBy("id", "copy", "item", "lowered", (F.col("pos") - F.col("place")).alias("shift"))
               .agg(F.collect_set("place").alias("places"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"),
                    F.first("total").alias("total"))
               .withColumn("names", F.expr("filter(slots, s -> s.name)"))
               .where("size(names) = size(array_distinct(names.was)) AND size(names) = size(array_distinct(names.now))"))
    found = (aligned.groupBy("id", "copy", "item", "lowered")
             .agg((F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("total")).alias("coverage"),
                  F.max(F.expr("exists(slots, s -> s.was <> s.now)")).alias("changed"))
             .where(F.col("coverage") >= share).drop("lowered"))
    copies = value_copies(rows, benchmark, index, share)
    return ((found if copies is None else found.union(copies)).groupBy("id", "copy", "item")
            .agg(F.max("coverage").alias("coverage"), F.max("changed").alias("changed")).withColumnRenamed("item", "item_id"))


def report(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``changed`` of every contaminated document and item."""
    return contaminated(docs, benchmark, share).select(public_id().alias("doc_id"), "item_id", "coverage", "changed")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, least_words: int = 3) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of at least ``least_words`` words and numbers.

    A shorter item, such as a one-word answer, stands in very many clean documents. ``report``
    lists those too.
    """
    telling = benchmark.where(F.size(F.expr(TOKENS)) >= least_words)
    found = contaminated(docs, telling, share).select("id", "copy").distinct()
    return keyed(docs).join(found, ["id", "copy"], "left_anti").select("row.*")
