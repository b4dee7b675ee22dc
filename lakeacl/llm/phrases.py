"""Phrases whose words occur together more often than apart, mined by SON partitioning.

The corpus is dealt to a fixed number of shards. A phrase that reaches the support in the
corpus reaches its proportional share in one shard at least, so mining every shard completely
at that lowered support finds all frequent phrases. Only those candidates are then counted
over the whole corpus, by their text.

The support is an absolute count, and shards that are too many would lower it to one and spare
nothing. A shard is therefore a share of the corpus that many tasks mine together, not what one
task holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeacl.llm.hashed_words import Words, find_words, folding, mix, portions
from lakeacl.session import materialize

FOLD = folding(b" \t", b".,;:!?\n\x0b\x0c\r")
NO_LANGUAGE = "und"


def phrase_keys(words: Words, languages: list[str], longest: int) -> list[np.ndarray]:
    """Keys of the phrases of 1, 2, ... ``longest`` words that begin at each word; zero where a piece ends before.

    Equal phrases of one language have equal keys.
    """
    seeds = {c: int.from_bytes(blake2b(c.encode(), digest_size=8).digest()) for c in set(languages)}
    keys = [mix(words.hash + np.array([seeds[c] for c in languages], dtype=np.uint64)[words.row])]
    for n in range(2, longest + 1):
        begun = max(0, len(words.hash) - n + 1)
        longer = np.zeros(len(words.hash), dtype=np.uint64)
        whole = words.piece[n - 1:] == words.piece[:begun]
        longer[:begun] = mix(keys[-1][:begun] * np.uint64(31) + words.hash[n - 1:]) * whole
        keys.append(longer)
    return keys


class KeySet:
    """Bitmap of keys; ``holds`` is never wrong about a key that was put in, and seldom about others."""

    def __init__(self, bits: int):
        self.bits, self.bytes = bits, np.zeros(1 << (bits - 3), dtype=np.uint8)

    def add(self, keys: DataFrame) -> None:
        """Adds the column ``key``. The bits are joined in Spark, so the driver gets at most 2**(bits - 6) rows."""
        place = F.col("key").bitwiseAND((1 << self.bits) - 1)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
        rows = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.bytes.view("<i8")[rows.column("at").to_numpy()] |= rows.column("bits").to_numpy()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = (keys & np.uint64((1 << self.bits) - 1)).astype(np.int64)
        return (self.bytes[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def shard_counts(docs: DataFrame, length: int, shorter: KeySet | None, shards: int) -> DataFrame:
    """``shard``, ``key`` and ``count`` of phrases of ``length`` words; both shorter phrases in each must be in ``shorter``."""
    known = docs.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            keys = phrase_keys(find_words(part.column("text"), FOLD), part.column("lang").to_pylist(), length)
            found = keys[-1]
            if length > 1:
                both = known.value.holds(keys[-2])
                found = found[:-1][both[:-1] & both[1:] & (found[:-1] != 0)]
            found, count = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.repeat(part.column("shard")[0], len(found)), pa.array(found.view(np.int64)),
                                              pa.array(count)], names=["shard", "key", "count"])

    dealt = docs.withColumn("shard", F.spark_partition_id() % shards)
    return dealt.mapInArrow(run, "shard int, key long, count long").groupBy("shard", "key").agg(F.sum("count").alias("count"))


def mine_shards(docs: DataFrame, support: int, longest: int, shards: int, bits: int) -> KeySet:
    """Keys of all phrases that may reach ``support`` in the corpus, level by level of length.

    A shard that misses a phrase holds it less often than the local support, which bounds the
    phrase's count in the corpus from above; phrases bound to stay below the support are left out.
    """
    local = -(-support // shards)
    candidates = KeySet(bits)
    for length in range(1, longest + 1):
        frequent = shard_counts(docs, length, candidates if length > 1 else None, shards).where(F.col("count") >= local)
        most = F.sum("count") + (shards - F.count("*")) * (local - 1)
        candidates.add(frequent.groupBy("key").agg(most.alias("most")).where(F.col("most") >= support))
    return candidates


def count_phrases(docs: DataFrame, candidates: KeySet, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of every candidate; ``words`` 0 counts all words of a language."""
    known = docs.sparkSession.sparkContext.broadcast(candidates)

    def batch(n: int, languages: list[str], texts: list[bytes], count: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
                                           pa.repeat(pa.scalar(n, pa.int32()), len(count)), pa.array(count, pa.int64())],
                                          names=["lang", "phrase", "words", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Phrases leave as text, so less of the corpus is held at a time than while mining.
        for part in portions(batches, "text", 2 << 20):
            words, languages = find_words(part.column("text"), FOLD), part.column("lang").to_pylist()
            used, total = np.unique(words.row, return_counts=True)
            yield batch(0, [languages[k] for k in used], [b""] * len(used), total)
            for n, keys in enumerate(phrase_keys(words, languages, longest), 1):
                at = np.flatnonzero((keys != 0) & known.value.holds(keys))
                _, first, count = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                places = zip(words.start[at].tolist(), words.end[at + n - 1].tolist(), strict=True)
                yield batch(n, [languages[k] for k in words.row[at]], [b" ".join(words.folded[a:b].split()) for a, b in places], count)

    rows = docs.mapInArrow(run, "lang string, phrase string, words int, count long")
    return rows.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, covered: int = 80, top: int = 2000,
                 shards: int = 10, bits: int = 28) -> DataFrame:
    """Best phrases of 2 to ``longest`` words in each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); repeated rows count each time.
    A-Z are put in lower case, punctuation marks and line ends part the text, blanks and tabs the
    words. ``a`` counts the phrase, ``n`` all words of the language, ``l`` and ``r`` the two parts of
    the phrase where it holds together least: ``score`` is 2,000,000 * a / (l + r), rounded down, at
    that cut. A phrase is left out if a longer frequent one holds at least ``covered`` percent of its
    occurrences. ``shards`` and ``bits`` (size of the candidates' bitmap) change the work, not the result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = count_phrases(texts, mine_shards(texts, support, longest, shards, bits), longest)
    counts = materialize(counts.where((F.col("words") == 0) | (F.col("count") >= support)))
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    phrases = counts.where("words > 1").withColumnRenamed("count", "a")

    part = {side: counts.where("words > 0").select("lang", F.col("phrase").alias(f"{side}_part"), F.col("count").alias(side)) for side in "lr"}
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("l_part", F.expr("array_join(slice(split(phrase, ' '), 1, k), ' ')"))
            .withColumn("r_part", F.expr("array_join(slice(split(phrase, ' '), k + 1, words - k), ' ')"))
            .join(part["l"], ["lang", "l_part"]).join(part["r"], ["lang", "r_part"])
            # As decimals, the products hold any count.
            .withColumn("score", F.expr("2000000bd * a div (l + r)")))
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), "
                   "i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | F.expr(f"100bd * longer < {covered}bd * a"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # A language's phrases are first ranked within slices, so that no task sorts all of them.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
