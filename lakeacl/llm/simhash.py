"""SimHash near-dedup through fuzzy hashing with the binary Golay code.

The perfect (23, 12) Golay code puts every 23-bit word within three bits of exactly one
codeword. A word gets as keys the 12-bit indices of all codewords within four bits: one key
if its nearest codeword is at most two bits away, else six. Two words that differ in at
most two bits always share a key, because the word halfway between them is within three bits
of a codeword that is then within four bits of both.

A 64-bit fingerprint is three segments. If two fingerprints differ in at most four bits,
some two segments hold at most two of these errors together, so the pair of their Golay keys
matches. Fingerprints are joined on such pairs of keys and verified by their bit distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.llm.components import connected_components
from lakeacl.llm.rows import keyed, public_id
from lakeacl.session import materialize

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Bits of the fingerprint: first bit and length of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
PAIRS = ((0, 1), (0, 2), (1, 2))
#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b110001110101
MAX_BITS = 4


def fingerprint(text: str, words: int) -> int:
    """64-bit SimHash over shingles of ``words`` words; a bit is set if over half the hashes have it.

    Words are separated by ASCII white space and A-Z count as a-z. Fewer words than a shingle
    make one shingle; no words give 0.
    """
    found = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[k:] for k in range(words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``copy`` and signed 64-bit ``fingerprint`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copy"), pa.array(prints, pa.int64())],
                                             names=["id", "copy", "fingerprint"])

    return keyed(docs).select("id", "copy", "text").mapInArrow(run, "id long, copy long, fingerprint long")


def parity(data: np.ndarray) -> np.ndarray:
    """Check bits of 12-bit data words: the remainder of data * x^11 by the generator."""
    rest = data << 11
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def decoder() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of every data word; for each syndrome, the up to six words of at most four bits that have it
    (lightest first), and their number."""
    check = parity(np.arange(4096))
    table, count = np.zeros((2048, 6), dtype=np.int64), np.zeros(2048, dtype=np.int64)
    for weight in range(5):
        for bits in itertools.combinations(range(23), weight):
            word = sum(1 << bit for bit in bits)
            syndrome = check[word >> 11] ^ (word & 2047)
            table[syndrome, count[syndrome]] = word
            count[syndrome] += 1
    return check, table, count


def codeword_keys(prints: np.ndarray, tables: tuple) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each segment: the codeword indices of every fingerprint (six columns), and how many of them count.

    ``tables`` comes from ``decoder``.
    """
    check, patterns, counts = tables
    out = []
    for first, length in SEGMENTS:
        word = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << length) - 1)
        syndrome = check[word >> 11] ^ (word & 2047)
        out.append(((word[:, None] ^ patterns[syndrome]) >> 11, counts[syndrome]))
    return out


def golay_keys(prints: DataFrame) -> DataFrame:
    """``fingerprint``, ``key`` (segment pair and two codeword indices) and ``near``, a row for each pair of keys.

    Bit s of ``near`` is set if the key of the pair's segment s is the fingerprint's nearest codeword.
    """
    tables = decoder()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 2048):
                values = whole.column("fingerprint").slice(start, 2048).to_numpy()
                keys = codeword_keys(values, tables)
                for pair, (s, t) in enumerate(PAIRS):
                    row, i, j = np.nonzero((np.arange(6) < keys[s][1][:, None])[:, :, None]
                                           & (np.arange(6) < keys[t][1][:, None])[:, None, :])
                    key = pair << 24 | keys[s][0][row, i] << 12 | keys[t][0][row, j]
                    near = (i == 0).astype(np.int8) | (j == 0).astype(np.int8) << 1
                    yield pa.RecordBatch.from_arrays([pa.array(values[row]), pa.array(key.astype(np.int32)), pa.array(near)],
                                                     names=["fingerprint", "key", "near"])

    return prints.select("fingerprint").mapInArrow(run, "fingerprint long, key int, near byte")


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits (4 or fewer).

    A near pair shares several keys. The join keeps the match of the first pair of segments
    that holds at most two errors, and for a segment with at most one error only the match
    on a's nearest codeword, so that a pair comes out once, or a few times if one segment
    holds two errors. Each fingerprint has many keys, which Spark does not foresee: it would
    broadcast them all, judging by the few bytes of the fingerprints.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find at most {MAX_BITS} differing bits")
    keys = golay_keys(prints)
    left = keys.where("near > 0").selectExpr("fingerprint as a", "key", "near")
    right = keys.selectExpr("fingerprint as b", "key as other").hint("merge")
    errors = [f"bit_count((a ^ b) & {((1 << length) - 1) << first if first + length < 64 else -(1 << first)}L)"
              for first, length in SEGMENTS]
    matches = " ".join(
        f"WHEN {errors[s]} + {errors[t]} <= 2 THEN shiftright(key, 24) = {pair}"
        f" AND ({errors[s]} = 2 OR (near & 1) > 0) AND ({errors[t]} = 2 OR (near & 2) > 0)"
        for pair, (s, t) in enumerate(PAIRS))
    return left.join(right, F.expr(f"key = other AND a < b AND bit_count(a ^ b) <= {max_bits} AND CASE {matches} END")
                     ).select("a", "b")


def grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``id``, ``copy``, ``fingerprint``, ``root`` (a fingerprint that names the component) and ``component_id``."""
    prints = materialize(fingerprints(docs, words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(public_id()).alias("lowest")))
    roots = connected_components(near_pairs(distinct, max_bits))
    classes = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    lowest = classes.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return prints.join(classes.join(lowest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents link where their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links reach, the document's own included.
    Null and empty texts have fingerprint 0 and link like others. A null doc_id never becomes
    a component's id unless the component has no other. Repeated rows each get their row.
    Exact copies share a fingerprint and are compared once.
    """
    return grouped(docs, words, max_bits).select(
        public_id().alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group: that with the smallest doc_id.

    A document without an id stays only where its group has no other. Repeated rows are one document.
    """
    place = F.struct(public_id().isNull().alias("nameless"), "id", "copy")
    first = grouped(docs, words, max_bits).groupBy("root").agg(F.min(place).alias("first")).select("first.id", "first.copy")
    kept = keyed(docs).join(first, ["id", "copy"], "left_semi").dropDuplicates(["id", "copy"])
    return kept.select("row.*")
