"""Secret scan: fixed credential patterns, and a character Markov test for random strings.

Two first-order Markov models over the characters of credentials are trained from labelled
strings, one on random strings and one on ordinary words, identifiers and paths. Runs of such
characters are parted where words and paths are joined, and neighbouring parts are reported
together when their log-likelihood ratio favours "random" clearly enough.
"""

from __future__ import annotations

import random
import re
import sysconfig
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.llm.rows import hash_sample

#: A credential after its name; group 2 is the value.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20
KINDS = ("assign", "access", "hex", "random")

#: Characters that the Markov models know, in the order of their codes; 0 stands before the first character.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODES = np.zeros(256, dtype=np.int64)
CODES[np.frombuffer(ALPHABET.encode(), dtype=np.uint8)] = np.arange(1, len(ALPHABET) + 1)
SIZE = len(ALPHABET) + 1
#: Weight of the single characters' shares in a row of pair counts.
PRIOR_PAIRS = 20
#: Shortest random string that is reported.
LEAST = 16
#: What lies between the signs that join words and paths.
PART = re.compile("[^/_=-]+")
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")


@dataclass(frozen=True)
class RandomStringModel:
    """``ratio[a, b]``: log-likelihood ratio of character b after a, "random" against "ordinary".

    Each character must bring ``threshold`` on average, and a whole string ``evidence`` above that.
    """

    ratio: np.ndarray
    threshold: float = 0.2
    evidence: float = 4.0

    def ratios(self, text: str) -> np.ndarray:
        codes = np.concatenate(([0], CODES[np.frombuffer(text.encode(), dtype=np.uint8)]))
        return self.ratio[codes[:-1], codes[1:]]

    def score(self, text: str) -> float:
        return float(self.ratios(text).mean())


def pair_counts(samples: DataFrame) -> DataFrame:
    """Character pairs of labelled strings (``text``, ``random``), counted by label; null texts count nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = np.zeros((2, SIZE * SIZE), dtype=np.int64)
            for text, random in zip(*(batch.column(c).to_pylist() for c in ("text", "random")), strict=True):
                codes = CODES[np.frombuffer((text or "").encode(), dtype=np.uint8)]
                pairs = np.concatenate(([0], codes[:-1])) * SIZE + codes if len(codes) else codes
                np.add.at(tables[int(bool(random))], pairs, 1)
            label, pair = np.nonzero(tables)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (label, pair, tables[label, pair])],
                                             names=["label", "pair", "n"])

    counted = samples.select("text", "random").mapInArrow(count, "label long, pair long, n long")
    return counted.groupBy("label", "pair").agg(F.sum("n").alias("n"))


def train(samples: DataFrame) -> RandomStringModel:
    """Fit both Markov models to labelled strings (``text`` string, ``random`` boolean).

    Only the pair counts, at most two tables of the alphabet squared, reach the driver. A pair
    seen seldom or never gets a share of how common its second character is, which itself
    starts from one; without samples the ratio is 0 everywhere.
    """
    tables = np.zeros((2, SIZE, SIZE))
    for label, pair, n in pair_counts(samples).collect():
        tables[label, pair // SIZE, pair % SIZE] = n
    single = tables.sum(axis=1, keepdims=True) + 1
    single /= single.sum(axis=2, keepdims=True)
    log = np.log((tables + PRIOR_PAIRS * single) / (tables.sum(axis=2, keepdims=True) + PRIOR_PAIRS))
    return RandomStringModel(log[1] - log[0])


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, leftmost and non-overlapping within each kind."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    for run in RUN.finditer(text):  # every access key and hex string lies within one such run
        if "AKIA" in run[0]:
            spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, *run.span())
                      if m.end() - m.start() >= MIN_ACCESS]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *run.span())]
    return sorted(spans)


def random_stretches(text: str, start: int, end: int, model: RandomStringModel) -> Iterator[tuple[int, int]]:
    """Random strings in ``text[start:end]``, which holds credential characters only, in one pass.

    Parts are added up until they lose as much as a string needs. Whatever lies between the
    best end and there is too weak to be a string of its own, so nothing is looked at twice.
    """
    if end - start < LEAST:
        return
    reached = np.concatenate(([0], np.cumsum(model.ratios(text[start:end]) - model.threshold)))
    total = best = 0.0
    first = last = None
    for part in PART.finditer(text, start, end):
        first = part.start() if first is None else first
        total += reached[part.end() - start] - reached[part.start() - start]
        if total > best:
            best, last = total, part.end()
        elif total <= max(0.0, best - model.evidence):
            if best >= model.evidence and last - first >= LEAST:
                yield first, last
            total, best, first = 0.0, 0.0, None
    if best >= model.evidence and last - first >= LEAST:
        yield first, last


def random_spans(text: str, base: list[tuple[int, int, int]], model: RandomStringModel) -> list[tuple[int, int, int]]:
    """What the models take for random strings, outside the fixed patterns' spans ``base``, which are sorted."""
    found, known, done = [], 0, 0
    for run in RUN.finditer(text):
        start = max(run.start(), done)
        while known < len(base) and base[known][0] < run.end():
            first, _, last = base[known]
            found += [(a, 3, b) for a, b in random_stretches(text, start, first, model)]
            done = max(done, last)
            start = max(start, done)
            known += 1
        found += [(a, 3, b) for a, b in random_stretches(text, start, run.end(), model)]
    return found


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def generated_strings(n: int = 1000, seed: int = 0) -> list[str]:
    """Random strings of 16 to 64 characters, ``n`` for each kind of alphabet that credentials are written in."""
    upper, lower, digits = ALPHABET[:26], ALPHABET[26:52], ALPHABET[52:62]
    alphabets = (upper + lower + digits, upper + lower + digits + "+/", upper + lower + digits + "-_", lower + digits,
                 upper + digits, digits + "abcdef", digits + "ABCDEF", upper + lower)
    pick = random.Random(seed)
    return ["".join(pick.choices(chars, k=pick.randint(16, 64))) for chars in alphabets for _ in range(n)]


def program_names() -> list[str]:
    """Identifiers and module paths of Python's standard library: ordinary strings that prose lacks.

    Names of several words are also given in camel case, as other languages write them.
    """
    library = Path(sysconfig.get_paths()["stdlib"])
    files = [path for path in library.glob("[a-z]*/*.py") if path.parent.name not in ("test", "idlelib")]
    names = {path.relative_to(library).with_suffix("").as_posix() for path in files}
    for path in [*library.glob("*.py"), *files]:
        names.update(re.findall(r"[A-Za-z_][A-Za-z0-9_]{7,}", path.read_text(encoding="utf-8", errors="replace")))
    joined = {"".join(word[:1].upper() + word[1:] for word in name.lower().split("_")) for name in names if "_" in name[1:]}
    return sorted(names | joined | {name[0].lower() + name[1:] for name in joined if name})


def labelled_strings(docs: DataFrame, sample_docs: int = 20_000) -> DataFrame:
    """Training strings (``text``, ``random``): generated random ones, and ordinary ones.

    Ordinary are program names, and the words of eight or more credential characters in about
    ``sample_docs`` documents that no fixed pattern touches.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                base, known = base_spans(text or ""), 0
                for word in WORD.finditer(text or ""):
                    while known < len(base) and base[known][2] <= word.start():
                        known += 1
                    if known == len(base) or base[known][0] >= word.end():
                        found.append(word[0])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["text"])

    spark = docs.sparkSession
    made = [(text, True) for text in generated_strings()] + [(text, False) for text in program_names()]
    return (hash_sample(docs, "doc_id", sample_docs).select("text").mapInArrow(words, "text string")
            .withColumn("random", F.lit(False)).union(spark.createDataFrame(made, "text string, random boolean")))


def scan(docs: DataFrame, model: RandomStringModel) -> DataFrame:
    """Secrets of every document (``doc_id``, ``text``): counts by kind and spans.

    ``base`` and ``spans`` list kind:start:end (code points, end exclusive) by start, then
    kind, joined by commas; ``spans`` also holds what only the models found. A null text is
    an empty one and has no secrets; null and repeated ids are returned as they are, one row
    each; an empty table gives an empty result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base_text, all_text = [], [], []
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                found = random_spans(text or "", base, model)
                counts.append([sum(kind == k for _, kind, _ in base) for k in range(3)] + [len(found)])
                base_text.append(listed(base))
                all_text.append(listed(sorted(base + found)))
            table = np.array(counts, dtype=np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, table.T), pa.array(base_text, pa.string()),
                 pa.array(all_text, pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base string, spans string")
