"""Packs tokenized documents into training sequences next to lexically similar ones.

Documents are dealt to shards of bounded size by the weightiest words that they share with
others, so similar ones meet in one shard however large the corpus is. Each shard holds a BM25 inverted index over
token ids, with document frequencies from the whole corpus. A seed document asks the index
for unused neighbours, which fill its window greedily; the last one is cut where the window
ends and its rest stays in the pool.
"""

from __future__ import annotations

import itertools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeacl.llm.rows import keyed, public_id
from lakeacl.session import materialize

END = 1
VOCABULARY = 65_536
#: A worker remembers this many words, so its memory stays bounded.
MAX_WORDS = 1_100_000
#: Documents tokenized at a time.
TOGETHER = 2500
#: A Latin word and the signs after it. Such a word is one piece for the tokenizer once it is in lower case.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@[-`{-~]*)")
#: Characters that stand for the bytes of a word in the vocabulary, where they aren't the bytes themselves.
BYTES = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
#: A document takes as much room in a shard as this many tokens, besides its own.
DOCUMENT_COST = 20
#: Documents sampled for each shard, and in all, to find where shards part.
SAMPLED_EACH, SAMPLED = 100, 50_000
PIECES = ("id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def word_ids(word: str, seen: dict[str, bytes], tokenizer: Tokenizer) -> bytes:
    """Token ids of a new word as little-endian 16-bit integers, also added to ``seen``.

    Plain words go straight to the vocabulary, which gives the same ids in a quarter of the time.
    """
    plain = PLAIN.fullmatch(word)
    if not plain:
        ids = array("H", tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
    else:
        letters, signs = plain[1].lower(), plain[2]
        ids = seen.get(letters)
        if ids is None:
            text = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTES)
            ids = seen[letters] = array("H", [token.id for token in tokenizer.model.tokenize(text)]).tobytes()
        if signs:
            if signs not in seen:
                seen[signs] = array("H", tokenizer.encode(signs, add_special_tokens=False).ids).tobytes()
            ids += seen[signs]
    seen[word] = ids
    return ids


def strings(words: pa.Array) -> list[str]:
    """The values of ``words``, none of them null, converted together; ``to_pylist`` takes ten times as long."""
    return words.to_numpy(zero_copy_only=False).tolist()


def unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(ids), dtype="<u2")


def counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` in order and how often each occurs, for at least one id.

    ``np.unique`` gives the same, but takes several times as long for 16-bit integers.
    """
    ids = np.sort(ids, kind="stable")
    last = np.ones(len(ids), dtype=bool)
    np.not_equal(ids[1:], ids[:-1], out=last[:-1])
    ends = last.nonzero()[0]
    times = ends + 1
    times[1:] -= times[:-1].copy()
    return ids[ends], times


def heaviest(weight: np.ndarray, n: int) -> list[int]:
    """Places of the ``n`` greatest weights (all, if fewer), none below 0, by falling weight; ties go to the earlier place."""
    left, found = weight.copy(), []
    for _ in range(min(n, len(left))):
        found.append(int(left.argmax()))
        left[found[-1]] = -1
    return found


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``id``, ``copy``, ``ids`` (see ``unpacked``; end id 1 included) and their number ``tokens`` of every document.

    The tokenizer must drop white space, put text in lower case and split it into words of
    letters, as word_bpe_49k.json does; another one is refused. Each worker then encodes every
    distinct word once and remembers its ids. Ids are kept as compressed 16-bit
    integers, which halves what is written and shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer, sample = Tokenizer.from_str(vocabulary), "Été, straße! Don't split 12 words; él niño À Í"
    known = np.frombuffer(b"".join(word_ids(w, {}, tokenizer) for w in sample.split(" ")), dtype="<u2").tolist()
    if tokenizer.get_vocab_size() > VOCABULARY or known != tokenizer.encode(sample, add_special_tokens=False).ids:
        raise ValueError(f"{tokenizer_file} is no lower-casing word tokenizer with ids below {VOCABULARY}")
    # Each worker keeps its own copy of this dictionary from task to task; the words it has seen stay in it.
    memory = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = memory.value
        if "tokenizer" not in known:
            known |= {"tokenizer": Tokenizer.from_str(known["vocabulary"]), "words": {"": b""}}
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in (b.slice(k, TOGETHER) for b in batches for k in range(0, len(b), TOGETHER)):
            words = pc.split_pattern(pc.replace_substring(batch.column("text"), "\n", " "), " ")
            coded = words.values.dictionary_encode()
            seen, tokenizer = known["words"], known["tokenizer"]
            each = pa.array([seen[w] if w in seen else word_ids(w, seen, tokenizer) for w in strings(coded.dictionary)], pa.binary())
            while len(seen) > MAX_WORDS:
                seen.popitem()  # the newest, which are the rarest
            ids = pc.binary_join(pa.ListArray.from_arrays(words.offsets, each.take(coded.indices)), b"")
            ids = pc.binary_join_element_wise(ids, np.array([END], dtype="<u2").tobytes(), b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copy"), pa.array([squeeze(x) for x in ids.to_pylist()], pa.binary()),
                 pc.divide(pc.binary_length(ids), 2).cast("int64")], names=["id", "copy", "ids", "tokens"])

    return keyed(docs).select("id", "copy", "text").mapInArrow(run, "id long, copy long, ids binary, tokens long")


def document_frequencies(tokenized: DataFrame) -> np.ndarray:
    """Number of documents that hold each token id; one number for each id of the vocabulary reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(VOCABULARY, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                count[unpacked(ids)] += 1  # adds one for each distinct id, however often it stands there
        found = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count[found])], names=["token", "n"])

    out = np.zeros(VOCABULARY)
    for token, n in tokenized.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        out[token] = n
    return out


def bm25(idf: np.ndarray, tf: np.ndarray, length, mean_length: float, k1: float = 1.2, b: float = 0.75) -> np.ndarray:
    return idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean_length))


def content_keys(tokenized: DataFrame, idf: np.ndarray, common: np.ndarray, mean_length: float,
                 cuts: np.ndarray | None = None) -> DataFrame:
    """``tokenized`` with ``shard``, the range between ``cuts`` that holds a document's key; without cuts, ``key`` and ``tokens``.

    A key is made of the three weightiest tokens that are ``common`` enough to bring documents
    together, then 16 bits of the row's number. Keys in order thus keep similar documents
    together, and a cut through a frequent token parts them by the next one. The number parts
    documents that are all alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(len(batch), dtype=np.int64)
            for k, (ids, row) in enumerate(zip(batch.column("ids").to_pylist(), batch.column("row").to_pylist(), strict=True)):
                ids = unpacked(ids)
                terms, tf = counted(ids)
                weight = bm25(idf[terms], tf, len(ids), mean_length) * common[terms]
                best = [*terms[heaviest(weight, 3)].tolist(), 0, 0][:3]
                spread = row * 0x9E3779B97F4A7C15 >> 48 & 0xFFFF
                keys[k] = (best[0] << 48 | best[1] << 32 | best[2] << 16 | spread) - (1 << 63)
            if cuts is None:
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("tokens")], names=["key", "tokens"])
            else:
                yield batch.append_column("shard", pa.array(np.searchsorted(cuts, keys, side="right")))

    if cuts is None:
        return tokenized.select("ids", "row", "tokens").mapInArrow(run, "key long, tokens long")
    return tokenized.mapInArrow(run, "id long, copy long, ids binary, tokens long, row long, shard long")


def shard_cuts(keys: DataFrame, shards: int) -> np.ndarray:
    """Keys that part the documents into ``shards`` ranges of about equal size, from the keys of a sample of them."""
    rows = keys.toArrow().sort_by("key")
    reached = np.cumsum(rows.column("tokens").to_numpy() + DOCUMENT_COST)
    places = np.searchsorted(reached, reached[-1] * np.arange(1, shards) / shards) if len(reached) else []
    return rows.column("key").to_numpy()[places]


class Index:
    """BM25 inverted index of one shard.

    Tokens in more than a quarter of its documents have a row of weights for all documents
    instead of a list, which is quicker to add up.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        terms, counts = zip(*map(counted, docs), strict=True)
        sizes = np.array([len(t) for t in terms])
        doc, term, tf = np.repeat(np.arange(len(docs)), sizes), np.concatenate(terms), np.concatenate(counts)
        length = np.array([len(ids) for ids in docs])[doc]
        weight = bm25(idf[term], tf, length, mean_length)
        self.size, self.terms = len(docs), terms
        order = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(len(idf) + 1))
        frequent = np.flatnonzero(np.diff(self.first) > len(docs) / 4)
        self.row = np.full(len(idf), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), len(docs)), dtype=np.float32)
        for k, t in enumerate(frequent):
            listed = slice(self.first[t], self.first[t + 1])
            self.rows[k, self.docs[listed]] = self.weights[listed]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents by falling score for all terms of the seed; ties go to the earlier document."""
        terms = self.terms[seed]
        row = self.row[terms]
        score = self.rows[row[row >= 0]].sum(axis=0, dtype=np.float32).astype(float)
        lists = [slice(a, b) for a, b in zip(self.first[terms[row < 0]], self.first[terms[row < 0] + 1], strict=True)]
        if lists:
            score += np.bincount(np.concatenate([self.docs[x] for x in lists]),
                                 np.concatenate([self.weights[x] for x in lists]), self.size)
        score *= unused
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def fill(lengths: list[int], window: int, neighbours) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every token once.

    Whole windows of long documents come first. Then the earliest document left is the seed,
    its ``neighbours(seed, unused)`` follow, and after them the next documents in order. Every
    sequence is full, but for the last ones: these take lengths that are powers of two and
    so need no padding either.
    """
    sequence = 0
    start = np.zeros(len(lengths), dtype=np.int64)
    for doc, length in enumerate(lengths):
        for first in range(0, length - window + 1, window):
            yield doc, first, window, sequence, 0
            sequence += 1
        start[doc] = length // window * window
    rest = np.array(lengths, dtype=np.int64) - start
    left, first = int(rest.sum()), 0
    while left:
        size = window if left >= window else 1 << (left.bit_length() - 1)
        while not rest[first]:
            first += 1
        offset, seed = 0, first
        later = (d for d in range(first, len(lengths)))
        for doc in itertools.chain([seed], neighbours(seed, rest > 0) if rest[seed] < size else [], later):
            taken = int(min(rest[doc], size - offset))
            if taken:
                yield int(doc), int(start[doc]), taken, sequence, offset
                start[doc] += taken
                rest[doc] -= taken
                offset += taken
                if offset == size:
                    break
        left -= size
        sequence += 1


def pack(docs: DataFrame, tokenizer_file: str | None = None, window: int = 2048, shard_tokens: int = 4_000_000) -> DataFrame:
    """Pieces of all documents in sequences of at most ``window`` tokens (a power of two).

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Every document ends with id 1, so null and empty texts are one token long.
    Repeated rows are packed as separate documents. ``tokenizer_file`` defaults to
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenized = tokenize(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Written with the table, a row's number stays the same when a later task is repeated.
    tokenized = materialize(tokenized.withColumn("row", F.monotonically_increasing_id()))
    count, total = tokenized.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    frequencies = document_frequencies(tokenized)
    idf = np.log1p((count - frequencies + 0.5) / (frequencies + 0.5))
    shards, mean_length = (total + DOCUMENT_COST * count) // shard_tokens + 1, total / max(count, 1)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("copy", "ascending")])
        ids = [unpacked(x) for x in table.column("ids").to_pylist()]
        index, shard = Index(ids, idf, mean_length), table.column("shard")[0].as_py()
        pieces = list(fill([len(x) for x in ids], window, index.neighbours))
        doc, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
        return pa.table({
            "id": table.column("id").take(pa.array(doc)), "start": start, "length": length,
            "ids": pa.array([ids[d][s:s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces], pa.binary()),
            "doc_tokens": table.column("tokens").take(pa.array(doc)), "sequence_id": (shard << 32) + sequence, "offset": offset})

    if shards == 1:
        dealt = tokenized.withColumn("shard", F.lit(0).cast("long"))
    else:
        # Rarer tokens would make groups much smaller than a shard.
        common = frequencies >= max(2, count / shards / 8)
        share = max(SAMPLED, SAMPLED_EACH * shards) / count
        sample = tokenized.where(F.pmod(F.xxhash64("row"), F.lit(1_000_003)) < share * 1_000_003)
        cuts = shard_cuts(content_keys(sample, idf, common, mean_length), shards)
        dealt = content_keys(tokenized, idf, common, mean_length, cuts)
    packed = dealt.groupBy("shard").applyInArrow(run, PIECES)
    return packed.select(public_id().alias("doc_id"), *[c for c in packed.columns if c != "id"])
