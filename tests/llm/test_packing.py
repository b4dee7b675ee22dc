"""Packed pieces put every token back in place."""

from __future__ import annotations

import os
import random
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakeacl.llm.packing import counted, heaviest, pack, strings


def test_round_trip(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(8)
    words = ["Anna", "été,", "don't", "12,5%", "straße", "<|endoftext|>", "x\tyz", "word", "réel", "İb", "\n", "  ", "\x1c", "a***"]
    docs = [(k, " ".join(rng.choices(words, k=rng.choice([3, 40, 400, 3000])))) for k in range(40)] + [(50, None), (51, ""), (None, "a b")]
    got = pack(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, ids int"), file, window=256, shard_tokens=20_000).collect()
    tokenizer = Tokenizer.from_file(file)
    for doc, text in docs:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((p for p in got if p.doc_id == doc), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist() == want
        assert all(p.doc_tokens == len(want) for p in pieces)
    sequences = defaultdict(list)
    for p in got:
        sequences[p.sequence_id].append((p.offset, p.length))
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:k]) for k in range(len(pieces))]
        total = sum(n for _, n in pieces)
        assert total <= 256 and total & (total - 1) == 0


def test_neighbours_share_words_and_odd_tables(spark):
    topics = [["apple", "pear", "plum"], ["engine", "wheel", "brake"]]
    docs = [(k, " ".join(topics[k % 2] * 5)) for k in range(40)]
    got = pack(spark.createDataFrame([*docs, (1, docs[1][1])], "doc_id long, text string"), window=64).collect()
    mixed = defaultdict(set)
    for p in got:
        mixed[p.sequence_id].add(p.doc_id % 2)
    assert sum(p.length for p in got) == 41 * got[0].doc_tokens
    assert sum(len(kinds) > 1 for kinds in mixed.values()) <= 2
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_documents_meet_across_shards(spark):
    rng = random.Random(4)
    words = "apple engine river music doctor castle winter planet bread tiger window silver garden soldier market".split()
    docs = [(k, " ".join([words[k % 15]] * 12 + rng.choices(["the", "of", "and"], k=3))) for k in range(600)]
    got = pack(spark.createDataFrame(docs, "doc_id long, text string"), window=64, shard_tokens=800).collect()
    topics = defaultdict(set)
    for p in got:
        topics[p.sequence_id].add(p.doc_id % 15)
    assert len({s >> 32 for s in topics}) > 8
    assert sum(len(t) == 1 for t in topics.values()) >= 0.7 * len(topics)


def test_equal_rows_are_dealt_to_several_shards(spark):
    got = pack(spark.createDataFrame([(None, "the same text")] * 400, "doc_id long, text string"), window=64, shard_tokens=200).collect()
    tokens = defaultdict(int)
    for p in got:
        tokens[p.sequence_id >> 32] += p.length
    assert sum(tokens.values()) == 400 * got[0].doc_tokens and max(tokens.values()) <= 400


def test_words_are_converted_together():
    words = pa.array([f"é{k}" for k in range(300_000)] + [""])
    start = time.process_time()
    each = words.to_pylist()
    middle = time.process_time()
    assert strings(words) == each
    assert time.process_time() - middle < (middle - start) / 2


def test_counts_and_heaviest_tokens():
    rng = np.random.default_rng(3)
    for size in (1, 2, 900):
        ids = rng.integers(0, 300, size).astype("<u2")
        for got, want in zip(counted(ids), np.unique(ids, return_counts=True), strict=True):
            assert got.tolist() == want.tolist()
        weight = rng.integers(0, 9, size) / 2
        assert heaviest(weight, 3) == np.argsort(-weight, kind="stable")[:3].tolist()
