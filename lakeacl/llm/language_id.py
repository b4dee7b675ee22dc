"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.llm.hashed_words import portions

#: Lengths of the n-grams in characters.
LENGTHS = (1, 2, 3, 4)
#: N-grams share this many hash buckets.
BUCKETS = 1 << 16
#: Characters read at a time; n-grams across two such stretches of a text are left out.
STRETCH = 1 << 20
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def stretches(texts: list[str | None]) -> Iterator[tuple[int, str]]:
    """(row, text in lower case) of all texts, long ones in several parts."""
    for row, text in enumerate(texts):
        for k in range(0, len(text or ""), STRETCH):
            yield row, text[k:k + STRETCH].lower()


def grouped(parts: Iterator[tuple[int, str]]) -> Iterator[tuple[list[int], list[str]]]:
    """The parts in order, about ``STRETCH`` characters together."""
    rows, texts, size = [], [], 0
    for row, text in parts:
        rows.append(row)
        texts.append(text)
        size += len(text)
        if size >= STRETCH:
            yield rows, texts
            rows, texts, size = [], [], 0
    if rows:
        yield rows, texts


def ngrams(texts: list[str | None], letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays (row, bucket) with every n-gram of the texts, in order of the rows.

    Only letters count; what stands between two words counts as one blank, as does the start of a text.
    """
    for rows, parts in grouped(stretches(texts)):
        codes = np.frombuffer(" ".join(["", *parts]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        row = np.repeat(rows, [len(p) + 1 for p in parts])
        letter = letters[codes]
        kept = letter | np.append(letter[1:], False)
        codes, row = np.where(letter, codes, 32)[kept].astype(np.uint32), row[kept]
        key = np.zeros(len(codes), dtype=np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            size = max(0, len(codes) - n + 1)
            key = key[:size] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
            if n in LENGTHS:
                whole = row[:size] == row[n - 1:]
                spread = (key ^ (key >> np.uint32(15))) * np.uint32(0x9E3779B1)
                yield row[:size][whole], (spread >> np.uint32(16))[whole].astype(np.int64) % BUCKETS


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, k]`` is the log-probability of an n-gram in ``languages[k]``, ``prior[k]`` that of the language."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray
    letters: np.ndarray

    def probabilities(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each text, and whether the text has a letter."""
        total, known = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=bool)
        step = max(1, (4 << 20) // len(self.languages))
        for row, bucket in ngrams(texts, self.letters):
            known[row] = True
            for k in range(0, len(row), step):
                part = row[k:k + step]
                first = np.flatnonzero(np.diff(part, prepend=-1))
                total[part[first]] += np.add.reduceat(self.weights[bucket[k:k + step]], first, axis=0, dtype=np.float64)
        # Every letter is counted once for each length, so their sum would claim too much.
        total = self.prior + total / len(LENGTHS)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True), known


def train(docs: DataFrame, texts_each: int = 5000, max_languages: int = 100, smoothing: float = 0.5) -> LanguageModel | None:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) with language and text; None if there are none.

    About ``texts_each`` rows of each language are read, picked by a hash of id and text, and the
    ``max_languages`` most frequent languages are learned. Shares of the languages come from all rows.
    Spark adds up the n-grams; the driver gets at most one count for each bucket and language.
    """
    labelled = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"),
                           F.xxhash64("doc_id", "text").alias("place")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()}
    if not sizes:
        return None
    languages, letters = sorted(sizes), letter_table()
    codes = {lang: k for k, lang in enumerate(languages)}
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_each / sizes[lang]))])
    sample = labelled.where(F.pmod("place", F.lit(1_000_003)) < F.try_element_at(share, F.col("lang")) * 1_000_003)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(codes) * BUCKETS, dtype=np.int64)
        for part in portions(batches, "text"):
            code = np.array([codes[x] for x in part.column("lang").to_pylist()], dtype=np.int64)
            for row, bucket in ngrams(part.column("text").to_pylist(), letters):
                count += np.bincount(code[row] * BUCKETS + bucket, minlength=len(count))
        found = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count[found])], names=["place", "count"])

    counts = sample.select("lang", "text").mapInArrow(run, "place long, count long").groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    table = np.full(len(languages) * BUCKETS, smoothing)
    table[counts.column("place").to_numpy()] += counts.column("count").to_numpy()
    table = table.reshape(len(languages), BUCKETS)
    weights = np.log(table / table.sum(axis=1, keepdims=True)).T.astype(np.float32)
    prior = np.log(np.array([sizes[lang] for lang in languages]) / sum(sizes.values()))
    return LanguageModel(languages, prior, np.ascontiguousarray(weights), letters)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with the struct ``language``: the likeliest ``lang`` and its probability ``score``.

    Texts that are null or have no letter get ``und`` and 0, as does every text without a model.
    """
    # Its size is bounded by the number of buckets and languages.
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        if known.value is None or not len(texts):
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)})
        chance, lettered = known.value.probabilities(texts.tolist())
        best = np.array(known.value.languages, dtype=object)[chance.argmax(axis=1)]
        return pd.DataFrame({"lang": np.where(lettered, best, UNKNOWN), "score": np.where(lettered, chance.max(axis=1), 0.0)})

    return docs.withColumn("language", language(F.col("text").cast("string")))
