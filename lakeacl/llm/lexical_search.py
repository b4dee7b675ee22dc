"""Ranked lexical search over bit-sliced Bloom signatures.

The index keeps a Bloom signature of each document, turned on its side: a slice is a bitmap
with one bit for each document of a block. A term's slices, joined by AND, mark every document
that may hold it, so the weighted sum over a query's terms bounds each score from above. Terms
also enter the signature once for each level of frequency that they reach, which keeps the bound
close. Documents whose bound is below the k-th best score found so far cannot be among the
best; all others are scored exactly from their text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeacl.llm.hashed_words import find_words, folding, mix, portions
from lakeacl.llm.rows import keyed, public_id
from lakeacl.session import materialize

#: Signs and blanks below code point 128 part terms; all else belongs to them.
FOLD = folding(bytes(b for b in range(128) if not chr(b).isalnum()))
#: A term is entered for each of these frequencies that it reaches in a document.
LEVELS = np.array([1, 2, 4, 8, 16, 32])
#: Bits that each entry sets, and bits of signature for each entry (at least).
PROBES, BITS = 2, 12
#: Bits in a block of the index, before compression.
BLOCK_BITS = 1 << 25
INDEX = "ids array<long>, copies array<long>, terms array<long>, bits int, slices binary"


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def probes(hashes: np.ndarray, level: int) -> np.ndarray:
    """Places of a term's bits for one level, before they are cut to the signature's size; one row for each probe."""
    return np.stack([mix(hashes + np.uint64(level * PROBES + k + 1)) for k in range(PROBES)]).astype(np.int64) & 0x7FFFFFFF


def build_index(docs: DataFrame) -> DataFrame:
    """Blocks of signatures of similar size (a power of two of ``bits``) of ``id``, ``copy`` and ``text``."""

    def block(bits: int, members: list[tuple]) -> dict:
        table = np.zeros((bits, -(-len(members) // 8) * 8), dtype=bool)
        for k, (*_, places) in enumerate(members):
            table[places & bits - 1, k] = True
        ids, copies, terms, _ = zip(*members, strict=True)
        return {"ids": ids, "copies": copies, "terms": terms, "bits": bits, "slices": np.packbits(table, axis=1).tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64())),
                            ("bits", pa.int32()), ("slices", pa.binary())])
        waiting: dict[int, list[tuple]] = {}
        for part in portions(batches, "text"):
            words = find_words(part.column("text"), FOLD)
            ends = np.searchsorted(words.row, np.arange(len(part) + 1))
            for k, key in enumerate(zip(part.column("id").to_pylist(), part.column("copy").to_pylist(), strict=True)):
                found, count = np.unique(words.hash[ends[k]:ends[k + 1]], return_counts=True)
                places = np.concatenate([probes(found[count >= n], level).ravel() for level, n in enumerate(LEVELS)])
                bits = 1 << max(8, (len(places) // PROBES * BITS - 1).bit_length())
                members = waiting.setdefault(bits, [])
                members.append((*key, int(ends[k + 1] - ends[k]), places))
                if len(members) >= min(1024, max(8, BLOCK_BITS // bits)):
                    yield pa.RecordBatch.from_pylist([block(bits, waiting.pop(bits))], schema)
        for bits, members in waiting.items():
            yield pa.RecordBatch.from_pylist([block(bits, members)], schema)

    return docs.select("id", "copy", "text").mapInArrow(run, INDEX)


class Corpus(NamedTuple):
    """Documents with a term, and terms of all documents."""

    documents: int
    terms: int

    def damping(self, terms):
        """What a document's length adds to a term's count before it is worth half."""
        return 100 - 25 + (25 * terms * self.documents) // max(self.terms, 1)


class Queries(NamedTuple):
    """A block of queries: ``terms`` are the distinct terms, ``weights[q, t]`` a term's weight times its repeats in the query."""

    terms: list[bytes]
    weights: np.ndarray

    def bounds(self, corpus: Corpus, terms: np.ndarray, bits: int, slices: bytes) -> np.ndarray:
        """Highest possible score of each query (row) for each document of an index block (column)."""
        table = np.frombuffer(slices, dtype=np.uint8).reshape(bits, -1)
        hashes = find_words(pa.array(self.terms, pa.binary()), FOLD).hash
        damping, total, below = 12.0 * corpus.damping(terms), np.zeros((len(self.weights), len(terms))), 0.0
        for level in range(len(LEVELS)):
            places = probes(hashes, level) & bits - 1
            held = np.bitwise_and.reduce([table[p] for p in places])
            some = held.any(axis=1)
            most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else np.inf
            worth = 1e9 / (1000 + damping / most)
            if some.any():
                held = np.unpackbits(held[some], axis=1, count=len(terms)).astype(np.float32)
                total += (worth - below) * (self.weights[:, some].astype(np.float32) @ held)
            below = worth
        return total * (1 + 1e-5) + 1

    def score(self, corpus: Corpus, text: str | None, wanted: list[int]) -> list[int]:
        """Exact scores of the ``wanted`` queries for one document."""
        words = split_terms(text)
        count, m = Counter(words), corpus.damping(len(words))
        tf = np.array([count[t] for t in self.terms], dtype=np.int64)
        return (self.weights[wanted] @ (1_000_000_000 * tf // (1000 * tf + 12 * m))).tolist()


def make_queries(docs: DataFrame, texts: list[str], corpus: Corpus) -> Queries:
    """Weighs the terms of ``texts`` by the number of documents that hold them."""
    counted = [Counter(split_terms(t)) for t in texts]
    terms = sorted(set().union(*counted))
    places = {t: k for k, t in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.update(places.keys() & set(split_terms(text)))
        yield pa.RecordBatch.from_pydict({"term": pa.array([places[t] for t in held], pa.int64()), "n": pa.array(list(held.values()), pa.int64())})

    weights = np.zeros((len(texts), len(terms)), dtype=np.int64)
    df = np.zeros(len(terms), dtype=np.int64)
    for term, n in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        df[term] = n
    each = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
    for q, count in enumerate(counted):
        for t, n in count.items():
            weights[q, places[t]] = n * each[places[t]]
    return Queries(terms, weights)


def best_rows(rows: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` rows of each query with the highest ``by``, numbered by ``rank``; ties go to the smaller id."""
    order = Window.partitionBy("query").orderBy(F.desc(by), "id", "copy")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def possible(index: DataFrame, queries: Queries, corpus: Corpus, least: np.ndarray | None, k: int) -> DataFrame:
    """``id``, ``copy`` and ``queries`` of the documents whose bound reaches the query's ``least``.

    Without ``least``, the ``k`` documents with the highest bounds for each query.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bound = queries.bounds(corpus, np.array(row["terms"]), row["bits"], row["slices"])
                if least is None:
                    top = np.argsort(-bound, axis=1, kind="stable")[:, :k]
                    query, doc = np.repeat(np.arange(len(bound)), top.shape[1]), top.ravel()
                else:
                    query, doc = np.nonzero(bound >= least[:, None])
                ids, copies = np.array(row["ids"]), np.array(row["copies"])
                yield pa.RecordBatch.from_pydict({"query": query, "id": ids[doc], "copy": copies[doc], "bound": bound[query, doc]})

    found = index.mapInArrow(run, "query long, id long, copy long, bound double")
    if least is None:
        found = best_rows(found, "bound", k)
    return found.groupBy("id", "copy").agg(F.collect_set("query").alias("queries"))


def scored(docs: DataFrame, chosen: DataFrame, queries: Queries, corpus: Corpus, k: int) -> DataFrame:
    """The best ``k`` of the ``chosen`` documents for each query, by exact score above 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Columns query, id, copy and score; a task keeps only the best rows of each query.
        best = np.zeros((0, 4), dtype=np.int64)
        for batch in batches:
            found = [(query, id_, copy, score) for id_, copy, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("id", "copy", "text", "queries")), strict=True)
                     for query, score in zip(wanted, queries.score(corpus, text, wanted), strict=True) if score > 0]
            best = np.concatenate([best, np.array(found, dtype=np.int64).reshape(-1, 4)])
            best = best[np.lexsort((best[:, 2], best[:, 1], -best[:, 3], best[:, 0]))]
            place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
            best = best[place < k]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.T], names=["query", "id", "copy", "score"])

    rows = docs.join(chosen, ["id", "copy"]).select("id", "copy", "text", "queries")
    return best_rows(rows.mapInArrow(run, "query long, id long, copy long, score long"), "score", k)


def search(docs: DataFrame, items: DataFrame, k: int = 20, block: int = 500) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs of letters
    and digits, A-Z in lower case; a document's score adds up each item term's rarity times a share that
    grows with its count in the document and falls with the document's length. Equal scores are ranked
    by document id. Null and empty texts have no terms and are never found; repeated documents are
    ranked each, equal items are searched once. Items are searched ``block`` at a time, so what tasks are
    sent doesn't grow with their number.
    """
    docs = keyed(docs).select("id", "copy", "text")
    index = materialize(build_index(docs))
    corpus = Corpus(*index.select(F.explode("terms").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first())
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct().toLocalIterator()
    for rows in batched(asked, block):
        queries = make_queries(docs, [r["text"] for r in rows], corpus)
        # The best of the highest bounds give each query the score that other documents must reach.
        first = scored(docs, possible(index, queries, corpus, None, 3 * k), queries, corpus, k)
        least = np.ones(len(rows))
        for query, score in first.where(F.col("rank") == k).select("query", "score").collect():
            least[query] = score
        best = materialize(scored(docs, possible(index, queries, corpus, least, k), queries, corpus, k))
        names = docs.sparkSession.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)], "query long, item_id long")
        out = out.union(best.join(names, "query").select("item_id", F.col("rank").cast("int"), public_id().alias("doc_id"), "score"))
    return out
