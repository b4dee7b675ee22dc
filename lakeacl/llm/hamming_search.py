"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred, rotated so that their signs lose little (iterative quantisation), and
reduced to one bit for each component. A code is indexed by several substrings. If two codes
differ in at most r bits, one of m substrings differs in at most r / m, so looking up the
substrings that near finds every code within the radius; these are ranked by exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.llm.rows import hash_sample

#: Bits of an indexed substring.
BITS = 16


@dataclass(frozen=True)
class Codes:
    """Centre and rotation of the binary codes, and the search radius in bits."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings for each vector."""
        bits = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % BITS))), axis=1).view(np.uint16)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and double ``vector`` of the rows that can be compared.

    Vectors that are null, empty or all zero, or that hold a null or non-finite component, are
    left out, and so are rows without an id and vectors not of the most common length.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((queries - vectors) ** 2).sum(axis=-1))


def learn(rows: DataFrame, sample: int = 5000, recall: float = 0.97, neighbours: int = 10, rounds: int = 30) -> Codes:
    """Learn codes from about ``sample`` vectors, and the radius that holds ``recall`` of their true neighbours."""
    x = np.array([r["vector"] for r in hash_sample(rows, "vec_id", sample).orderBy("vec_id").select("vector").collect()])
    mean = x.mean(axis=0)
    _, _, axes = np.linalg.svd(x - mean, full_matrices=False)
    axes = np.linalg.qr(np.vstack([axes, np.eye(x.shape[1])]).T)[0]
    turned = (x - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(x.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(turned @ turn).T @ turned)
        turn = (left @ right).T
    codes = Codes(mean, axes @ turn, 0)
    bits = codes.encode(x)
    found = []
    for query in range(0, len(x), max(1, len(x) // 300)):
        away = distances(x[query], x)
        away[query] = np.inf
        near = np.argsort(away, kind="stable")[:min(neighbours, len(x) - 1)]
        found.append(np.bitwise_count(bits[near] ^ bits[query]).sum(axis=1))
    return Codes(mean, axes @ turn, int(np.quantile(np.concatenate(found), recall)) if len(x) > 1 else 0)


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, codes: Codes, k: int) -> list[tuple]:
    """The k nearest rows of this block for each query: (query_id, vec_id, score).

    Where the radius holds fewer than k rows it grows, until it does or all are found.
    """
    bits, asked = codes.encode(x), codes.encode(q)
    parts = bits.shape[1]
    order = np.argsort(bits, axis=0, kind="stable")
    index = [np.unique(bits[order[:, p], p], return_index=True) for p in range(parts)]
    out = []
    for query, vector, code in zip(query_ids, q, asked, strict=True):
        radius, wanted = codes.radius, min(k, len(ids) - int((ids == query).sum()))
        while True:
            near = np.zeros(len(ids), dtype=bool)
            for p, (values, first) in enumerate(index):
                hit = np.bitwise_count(values ^ code[p]) <= radius // parts
                near[order[np.repeat(hit, np.diff(np.append(first, len(ids)))), p]] = True
            rows = np.flatnonzero(near & (ids != query))
            rows = rows[np.bitwise_count(bits[rows] ^ code).sum(axis=1) <= radius]
            if len(rows) >= wanted:
                break
            radius += parts
        away = distances(vector, x[rows])
        best = np.lexsort((ids[rows], away))[:k]
        out += [(int(query), int(ids[rows[b]]), float(away[b])) for b in best]
    return out


def nearest(vectors: DataFrame, every: int = 100, k: int = 10, block: int = 8192, query_block: int = 1024) -> DataFrame:
    """The ``k`` nearest vectors by Euclidean distance of each vector whose id is divisible by ``every``.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact distance in double
    precision; ties go to the smaller vec_id. Rows with the query's own id are no candidates.
    See ``usable`` for vectors that take no part. Vectors and queries are dealt into blocks of
    bounded size; each task indexes one block of vectors and looks up one block of queries.
    """
    rows = usable(vectors)
    total = rows.count()
    result = "query_id long, vec_id long, score double"
    if not total:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn(rows)
    queries = rows.where(F.pmod("vec_id", F.lit(every)) == 0)
    blocks, query_blocks = total // block + 1, queries.count() // query_block + 1
    own = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("*", own(blocks, 1).alias("b"), all_of(query_blocks).alias("q"))
    right = queries.select("*", own(query_blocks, 2).alias("q"), all_of(blocks).alias("b"))

    def run(block_rows: pa.Table, block_queries: pa.Table) -> pa.Table:
        found = []
        if block_rows.num_rows and block_queries.num_rows:
            (ids, x), (query_ids, q) = (
                (t.column("vec_id").to_numpy(), np.stack(t.column("vector").to_numpy())) for t in (
                    block_rows.sort_by("vec_id"), block_queries.sort_by("vec_id")))
            found = search_block(ids, x, query_ids, q, codes, k)
        return pa.table({n: pa.array([f[i] for f in found], t) for i, (n, t) in enumerate(
            (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})

    found = left.groupBy("b", "q").cogroup(right.groupBy("b", "q")).applyInArrow(run, result)
    best = F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
