"""Line dedup over overlapping windows of three lines.

Every three consecutive lines form a window. Where a window occurs more than once in the
corpus, all occurrences but the first are removed; overlapping windows merge, so a repeated
passage goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.llm.rows import keyed

#: Two hashes of the window that starts at line i, chained in opposite order, make one of 128 bits.
WINDOWS = """transform(sequence(0, size(lines) - 3), i -> struct(
    xxhash64(lines[i], lines[i + 1], lines[i + 2]) as a, xxhash64(lines[i + 2], lines[i + 1], lines[i]) as b))"""

#: The lines between removed windows: from three lines after one start up to the next start.
KEPT = """array_join(flatten(zip_with(array_prepend(starts, -3), array_append(starts, size(lines)),
    (a, b) -> slice(lines, a + 4, greatest(b - a - 3, 0)))), '\n')"""


def repeated_windows(lines: DataFrame) -> DataFrame:
    """``id``, ``copy`` and sorted ``starts`` of the windows that also occur earlier.

    Earlier is a smaller id, then copy, then line. Only hashes and places are shuffled. The
    first place of each window comes from an aggregation that Spark starts before the
    shuffle, so a window that fills a third of the corpus reaches no task as a whole.
    """
    windows = (lines.where("size(lines) >= 3").select("id", "copy", F.posexplode(F.expr(WINDOWS)))
               .select("col.a", "col.b", F.struct("id", "copy", "pos").alias("place")))
    first = windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first, ["a", "b"]).where("place > first").select("place.*")
    return later.groupBy("id", "copy").agg(F.sort_array(F.collect_set("pos")).alias("starts"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated three-line windows cut from ``text``.

    All columns and rows stay. A text that loses every line becomes empty; null texts and
    texts of fewer than three lines stay as they are. A document without an id comes before
    all others. Rows equal in id and text are one document: neither cuts the other.
    """
    rows = keyed(docs)
    lines = rows.select("id", "copy", F.split("text", "\n").alias("lines"))
    cut = (rows.join(repeated_windows(lines), ["id", "copy"], "left")
           .withColumn("lines", F.when(F.col("starts").isNotNull(), F.split("text", "\n"))))
    text = F.when(F.col("starts").isNull(), F.col("row.text")).otherwise(F.expr(KEPT))
    return cut.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
