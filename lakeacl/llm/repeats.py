"""Removes byte strings that repeat across a corpus, by prefix-free parsing.

A rolling hash over 32 bytes marks trigger positions: for every 100-byte string, the place
of its smallest hash. Strings with the same trigger form a phrase, so a phrase is cut out by
its content alone and equal text gives equal phrases wherever it stands. Phrases are sorted
by trigger and content: of each distinct phrase only the first place in the corpus enters the
dictionary, all later places are repeats as a whole. Where different phrases share a trigger,
a suffix array over their dictionary text, ordered to 100 bytes, finds the strings they have
in common, and the phrases' places in the parse put equal strings into corpus order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.llm.rows import keyed, public_id
from lakeacl.session import materialize

#: Length of the strings compared, and of the text under one rolling hash.
LENGTH, GRAM = 100, 32
#: Bytes taken at a time; numpy needs about fifty times as much memory.
CHUNK = 1_000_000
LOW = np.uint64(0xFFFFFFFF)

PHRASES = "anchor long, content long, id long, copy long, start int, size int, repeated boolean"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of the 32 bytes from each position, built from the hashes of 1, 2, 4, ... bytes."""
    out, step = data.astype(np.uint64) + np.uint64(1), 1
    while step < GRAM:
        out = out[:-step] * np.uint64(0x9E3779B97F4A7C15) + out[step:]
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        step *= 2
    return out


def triggers(hashes: np.ndarray) -> np.ndarray:
    """For each position, where the 100-byte string from there has its smallest hash (the last such place)."""
    width = LENGTH - GRAM + 1
    low, step = (hashes & ~LOW) | (LOW - np.arange(len(hashes), dtype=np.uint64)), 1
    while step * 2 <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[:len(low) - (width - step)], low[width - step:])
    return (LOW - (low & LOW)).astype(np.int64)


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Trigger hash, content hash, document, first string and number of strings of each phrase.

    ``data`` holds documents that end at ``ends``; no string reaches across an end.
    """
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    hashes = gram_hashes(data)
    at = triggers(hashes)
    doc = np.searchsorted(ends, np.arange(len(at)), side="right")
    string = np.flatnonzero(np.arange(len(at)) + LENGTH <= ends[doc])
    at = at[string]
    new = np.ones(len(string), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (string[1:] != string[:-1] + 1)
    first, last, at = string[new], string[np.append(new[1:], True)[:len(new)]], at[new]
    end = last + LENGTH
    # Six grams cover a phrase of at most 168 bytes.
    content = (at - first).astype(np.uint64)
    for place in (first, first + GRAM, first + 2 * GRAM, end - 3 * GRAM, end - 2 * GRAM, end - GRAM):
        content = content * np.uint64(0xD6E8FEB86659FD93) ^ hashes[place]
        content ^= content >> np.uint64(32)
    content += (end - first).astype(np.uint64)
    return hashes[at].view(np.int64), content.view(np.int64), doc[first], first, last - first + 1


def chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to about CHUNK bytes: data, ends, and the text and first byte of each part.

    Longer texts are cut into parts that overlap by 99 bytes, so every string lies in one part.
    """
    parts, size = [], 0
    for text, data in enumerate(texts):
        for first in range(0, max(1, len(data) - LENGTH + 1), CHUNK):
            part = data[first:first + CHUNK + LENGTH - 1]
            parts.append((text, first, part))
            size += len(part)
            if size >= CHUNK:
                yield joined(parts)
                parts, size = [], 0
    if parts:
        yield joined(parts)


def joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    text, first, data = zip(*parts, strict=True)
    return np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([len(x) for x in data]), np.array(text), np.array(first)


def parse(rows: DataFrame) -> DataFrame:
    """The phrases of every document: trigger hash ``anchor``, ``content`` hash, place, and ``size`` in strings.

    Of equal phrases within a batch all but the first are marked as ``repeated`` at once, so a
    very common phrase gives one row a batch to sort.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "copy"))
            found = []
            for data, ends, text, base in chunks([t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]):
                anchor, content, part, first, size = phrases(data, ends)
                offset = first - np.concatenate(([0], ends))[part] + base[part]
                found.append((anchor, content, ids[text[part]], copies[text[part]], offset, size))
            if found:
                anchor, content, doc, copy, start, size = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(content), pa.array(doc), pa.array(copy), pa.array(start.astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(later_places(anchor, content, doc, copy, start))],
                    names=["anchor", "content", "id", "copy", "start", "size", "repeated"])

    return rows.select("id", "copy", "text").mapInArrow(run, PHRASES)


def later_places(anchor, content, doc, copy, start) -> np.ndarray:
    """Marks every phrase that has an equal one at an earlier place."""
    order = np.lexsort((start, copy, doc, content, anchor))
    a, c, d, y, s = (x[order] for x in (anchor, content, doc, copy, start))
    same = (a[1:] == a[:-1]) & (c[1:] == c[:-1])
    # A phrase at the very place of the first one belongs to a repeated row, which is the same document.
    group = np.concatenate(([0], np.cumsum(~same)))
    head = np.concatenate(([0], np.flatnonzero(~same) + 1))[group]
    out = np.zeros(len(anchor), dtype=bool)
    out[order] = (d != d[head]) | (y != y[head]) | (s != s[head])
    return out


def columns(batches: Iterator[pa.RecordBatch]) -> tuple[int, dict[str, np.ndarray]]:
    """Number of rows and numpy columns of a whole partition; a null integer becomes 0."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return 0, {}
    table = pa.Table.from_batches(batches)
    return table.num_rows, {c: np.asarray(table.column(c).fill_null(0)) if pa.types.is_integer(table.schema.field(c).type)
                            else np.asarray(table.column(c)) for c in table.column_names}


def sort_phrases(parsed: DataFrame) -> DataFrame:
    """Repeated phrases: ``whole`` where an equal phrase stands earlier, else one to be compared by its suffixes.

    Phrases meet by trigger. The first place of a phrase whose trigger has no other phrase is dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, c = columns(batches)
        if not rows:
            return
        whole = c["repeated"].copy()
        fresh = np.flatnonzero(~whole)
        whole[fresh] = later_places(*(c[k][fresh] for k in ("anchor", "content", "id", "copy", "start")))
        first = np.flatnonzero(~whole)
        _, group, members = np.unique(c["anchor"][first], return_inverse=True, return_counts=True)
        keep = np.sort(np.concatenate((np.flatnonzero(whole), first[members[group] > 1])))
        names = ["anchor", "id", "copy", "start", "size"]
        yield pa.RecordBatch.from_arrays([pa.array(c[k][keep]) for k in names] + [pa.array(whole[keep])], names=[*names, "whole"])

    # Phrases known to be repeated need not meet any other, so they are spread evenly.
    key = F.when(F.col("repeated"), F.xxhash64("id", "start")).otherwise(F.col("anchor"))
    return parsed.repartition(key).mapInArrow(run, "anchor long, id long, copy long, start int, size int, whole boolean")


def ranks(data: np.ndarray) -> np.ndarray:
    """Rank of every suffix by its first 100 bytes, by prefix doubling; the last 99 suffixes have none."""
    order = data.astype(np.uint64)
    for step in (1, 2, 4):
        order = order[:-step] << np.uint64(8 * step) | order[step:]
    depth = 8
    while True:
        order = np.unique(order, return_inverse=True)[1].astype(np.uint64)
        if depth == LENGTH:
            return order
        step = min(depth, LENGTH - depth)
        order = order[:-step] << np.uint64(32) | order[step:]
        depth += step


def compare_suffixes(phrase_texts: DataFrame) -> DataFrame:
    """Spans (``id``, ``copy``, ``span``) of the strings that stand earlier in another phrase with the same trigger."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, c = columns(batches)
        if not rows:
            return
        order = np.lexsort((c["start"], c["copy"], c["id"], c["anchor"]))
        c = {k: v[order] for k, v in c.items()}
        twice = np.zeros(rows, dtype=bool)  # repeated rows bring the same phrase again
        twice[1:] = np.all([c[k][1:] == c[k][:-1] for k in ("anchor", "id", "copy", "start")], axis=0)
        c = {k: v[~twice] for k, v in c.items()}
        length = np.array([len(x) for x in c["text"]])
        # Groups of one trigger stay together; several make up about CHUNK bytes.
        part = np.cumsum(length) // CHUNK
        head = np.flatnonzero(np.concatenate(([True], c["anchor"][1:] != c["anchor"][:-1])))
        part = np.repeat(part[head], np.diff(np.append(head, len(part))))
        for rows_of_part in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            yield from spans_of({k: v[rows_of_part] for k, v in c.items()}, length[rows_of_part])

    return phrase_texts.repartition("anchor").mapInArrow(run, "id long, copy long, span long")


def spans_of(c: dict[str, np.ndarray], length: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of strings that are not the first of their rank. Phrases are in corpus order within each trigger."""
    base = np.cumsum(length) - length
    rank = ranks(np.frombuffer(b"".join(c["text"]), dtype=np.uint8))
    size = c["size"].astype(np.int64)
    phrase = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(size) - size, size)
    rank = rank[base[phrase] + within]
    later = np.ones(len(rank), dtype=bool)
    later[np.unique(rank, return_index=True)[1]] = False
    found = np.flatnonzero(later)
    if len(found):
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1] + 1) | (phrase[found[1:]] != phrase[found[:-1]])
        first, last = found[new], found[np.append(new[1:], True)]
        start = c["start"][phrase[first]] + within[first]
        stop = c["start"][phrase[last]] + within[last] + LENGTH
        yield pa.RecordBatch.from_arrays([pa.array(c["id"][phrase[first]]), pa.array(c["copy"][phrase[first]]),
                                          pa.array(start << 32 | stop)], names=["id", "copy", "span"])


def phrase_text(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes under the strings of each wanted phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, doc, copy, found in zip(*(batch.column(c).to_pylist() for c in ("text", "id", "copy", "phrases")), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                out += [(p["anchor"], doc, copy, p["start"], p["size"], data[p["start"]:p["start"] + p["size"] + LENGTH - 1])
                        for p in found]
            anchor, doc, copy, start, size, text = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(doc, pa.int64()), pa.array(copy, pa.int64()), pa.array(start, pa.int32()),
                 pa.array(size, pa.int32()), pa.array(text, pa.binary())], names=["anchor", "id", "copy", "start", "size", "text"])

    by_doc = wanted.groupBy("id", "copy").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("phrases"))
    return rows.join(by_doc, ["id", "copy"]).mapInArrow(
        run, "anchor long, id long, copy long, start int, size int, text binary")


def cut(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document with its spans cut out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                if not found.is_valid:
                    kept.append(data)
                    counts.append((len(data), 0, 0))
                    continue
                span = found.values.to_numpy()
                edges = np.bincount(span >> 32, minlength=len(data) + 1) - np.bincount(span & 0xFFFFFFFF, minlength=len(data) + 1)
                gone = np.cumsum(edges)[:-1] > 0
                kept.append(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes())
                counts.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            table = np.array(counts, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, table.T), pa.array(kept, pa.binary())],
                                             names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    by_doc = spans.groupBy("id", "copy").agg(F.collect_list("span").alias("spans"))
    return rows.join(by_doc, ["id", "copy"], "left").select("id", "text", "spans").mapInArrow(
        run, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes every byte that a 100-byte string covers which also starts earlier in the corpus.

    Earlier is a smaller doc_id, or an earlier start in the same document; overlaps count,
    and strings are judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed) and ``kept`` (the remaining UTF-8 bytes) for every row. Null
    texts count as empty; texts under 100 bytes stay whole. A null id comes before all
    others. Rows equal in id and text are one document and don't repeat each other.
    """
    rows = keyed(docs).select("id", "copy", "text")
    sorted_phrases = materialize(sort_phrases(parse(rows)))
    shared = compare_suffixes(phrase_text(rows, sorted_phrases.where("not whole")))
    whole = sorted_phrases.where("whole").selectExpr(
        "id", "copy", f"shiftleft(cast(start as bigint), 32) | (start + size + {LENGTH - 1}) as span")
    return cut(rows, whole.union(shared)).select(public_id().alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
