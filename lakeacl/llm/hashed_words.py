"""Words of many texts at once, as 64-bit hashes computed on the texts' bytes with numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Base of the polynomial that hashes a word's bytes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes hashed at a time; a longer word is hashed whole.
STRETCH = 1 << 20
SEPARATOR = re.compile(b"[ \n]")


class Words(NamedTuple):
    """Words in order: ``hash``, place in ``folded`` (``start``, ``end``), ``row`` of the text and ``piece`` of it."""

    folded: bytes
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    piece: np.ndarray


def folding(spaces: bytes, ends: bytes = b"") -> bytes:
    """Translation table: A-Z in lower case, ``spaces`` part words and ``ends`` end a piece of text as well."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for b in spaces:
        table[b] = 32
    for b in ends:
        table[b] = 10
    return bytes(table)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spreads the differences between 64-bit keys over all their bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return keys ^ (keys >> np.uint64(32))


def find_words(texts: pa.Array, fold: bytes) -> Words:
    """All words of ``texts`` (nulls have none) after translation by ``fold``, a table made by ``folding``.

    The end of a text also ends its last piece.
    """
    nothing, end = pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary())
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), nothing), nothing, end)
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset:joined.offset + len(joined) + 1]
    folded = joined.buffers()[2].to_pybytes()[offsets[0]:offsets[-1]].translate(fold) if len(joined) else b""
    found, place, pieces = [], 0, 0
    while place < len(folded):
        cut = SEPARATOR.search(folded, min(place + STRETCH, len(folded) - 1))
        stop = cut.end() if cut else len(folded)
        data = np.frombuffer(folded, dtype=np.uint8, count=stop - place, offset=place)
        apart = (data == 32) | (data == 10)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], apart, [True]))))
        start, end = edges[::2], edges[1::2]
        powers = np.full(len(data), BASE, dtype=np.uint64).cumprod()
        total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(data * powers, dtype=np.uint64)))
        back = np.full(len(data), INVERSE, dtype=np.uint64).cumprod()
        ended = np.cumsum(data == 10)
        found.append((mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64)),
                      start + place, end + place, ended[start] + pieces))
        place, pieces = stop, pieces + int(ended[-1])
    if not found:
        found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    hashes, start, end, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    row = np.repeat(np.arange(len(joined)), np.diff(np.searchsorted(start, offsets - offsets[0])))
    return Words(folded, hashes, start, end, row, piece)


def portions(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, about ``size`` bytes of ``column`` at a time; a longer text stands alone."""
    for batch in batches:
        reached = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(batch):
            before = reached[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(reached, before + size, side="right")))
            yield batch.slice(first, last - first)
            first = last
