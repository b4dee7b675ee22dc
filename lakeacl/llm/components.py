"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node that has an edge; ``root`` is the smallest node it reaches.

    ``edges`` has the long columns ``a`` and ``b``. Rounds of large-star and small-star steps
    turn each component into a star around its smallest node: every node points its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number of edges
    never grows, the minimum of each node is aggregated before the shuffle, and each round's
    edges are written to the shared folder. Loops and repeated edges are allowed; rows with a
    null are ignored.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    before, now = None, state(down)
    while now != before:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = smallest(large)
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))))
        down = materialize(small.distinct())
        before, now = now, state(down)
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
