"""Row keys and bounded samples shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a missing id inside the operators; it sorts before every real id, as null does.
NO_ID = -(2**63)


def keyed(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (all columns of the input as one struct), ``id``, ``copy`` and ``text``, none of these three null.

    Packing the input into a struct keeps its column names apart from those an operator adds.
    Ids are normally unique and ``copy`` is then 0. Where ids repeat, ``copy`` is a hash of
    the text, so (id, copy) still names one text, and rows equal in both are treated alike.
    """
    out = rows.select(F.struct("*").alias("row"),
                      F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                      F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    unique = out.groupBy("id").count().where("count > 1").isEmpty()
    return out.withColumn("copy", F.lit(0).cast("long") if unique else F.xxhash64("text"))


def public_id(column: str = "id"):
    """The id as the caller knows it: null where it was missing."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def hash_sample(rows: DataFrame, column: str, bound: int, seed: int = 0) -> DataFrame:
    """About ``bound`` rows, picked by a hash of ``column``; all rows if there are no more.

    The choice depends on the values alone, so a recomputed task picks the same rows.
    """
    total = rows.count()
    if total <= bound:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), column), F.lit(1_000_000_007)) < int(1_000_000_007 * bound / total))
