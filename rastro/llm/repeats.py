"""Remove byte strings that already occur in an earlier document.

Every string of ``LENGTH`` bytes belongs to the least hash among its ``PART``-byte parts, wherever it stands, so equal
strings always meet under one key. Neighbouring strings with the same key form a stretch. Most repeats are whole
stretches with equal hashes. Only where stretches with a key differ are their bytes compared, one copy of each: they
are indexed by their Burrows-Wheeler transform, and a breadth-first backward search sets the common prefixes
of neighbouring suffixes in increasing order. It stops at ``LENGTH``; suffixes not yet told apart share such a string.
A phrase that many texts surround differently gives a key more stretches than an index holds; their strings
are dealt out by their own hashes, and the first document of each comes from a plain aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rastro.llm.arrays import BYTE_VALUES, INVERSE, RADIX, chunks, mixed, powers
from rastro.llm.tables import stored

LENGTH = 50
PART = 20
CHUNK_CHARS = 1 << 17
#: Bytes of a key's differing stretches above which they are not indexed.
INDEX_BYTES = 1 << 20
#: An index takes further keys up to so many bytes; its arrays then stay in a processor's cache.
SHARED_INDEX_BYTES = 1 << 17
#: A byte that UTF-8 never uses, between the stretches of an index.
END = 0xFF


@lru_cache(maxsize=4)
def places(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(RADIX, n), powers(INVERSE, n)


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums whose differences, times the second array at their start, are the hashes of byte strings."""
    up, down = places(1 << max(18, int(len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums, down


@dataclass
class Stretches:
    """For each stretch: its key, the hash of its bytes, its text, and the starts of its strings there (from, up to)."""

    key: np.ndarray
    content: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def stretches(texts: list[bytes]) -> Stretches:
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none, none)
    sums, down = prefix_sums(data)
    least = (sums[PART:] - sums[:-PART]) * down[: len(data) - PART + 1]
    least ^= least >> np.uint64(29)
    least *= np.uint64(0xBF58476D1CE4E5B9)
    have, parts = 1, LENGTH - PART + 1
    while have < parts:
        step = min(have, parts - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    inside = np.zeros(len(least) + 1, np.int8)
    long = sizes >= LENGTH
    np.add.at(inside, first[long], 1)
    np.add.at(inside, (first + sizes - LENGTH + 1)[long], -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    edge = np.append(True, least[1:] != least[:-1])
    edge[first[long]] = True
    opens = np.flatnonzero(inside & edge)
    closes = np.minimum(np.append(opens[1:], len(least)), (first + sizes - LENGTH + 1)[np.searchsorted(first, opens, side="right") - 1])
    content = mixed((sums[closes + LENGTH - 1] - sums[opens]) * down[opens] + (closes - opens).astype(np.uint64))
    owner = np.searchsorted(first, opens, side="right") - 1
    return Stretches(least[opens].view(np.int64), content.view(np.int64), owner, opens - first[owner], closes - first[owner])


def coded(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Parts of a batch: the index of the first row, and the rows' texts in UTF-8."""
    at = 0
    for part in chunks(batch.column("text").to_pylist(), CHUNK_CHARS):
        yield at, [t.encode() for t in part]
        at += len(part)


def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every stretch: key, content, doc_id, and its place in the text, which is its start * 2^32 + the number of its strings."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for at, texts in coded(batch):
            s = stretches(texts)
            yield pa.RecordBatch.from_pydict({
                "key": s.key, "content": s.content, "doc_id": ids[at + s.owner], "place": (s.start << 32) + s.stop - s.start})


def bounds(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of the stretches at these places, and the byte after their last."""
    start = places >> 32
    return start, start + (places & 0xFFFFFFFF) + LENGTH - 1


def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by key, content and doc_id: those whose content an earlier document has (known), and, under
    a key with several contents, those in the first document of each."""
    held, last, several = np.zeros((4, 0), np.int64), None, False

    def result(rows: np.ndarray, known: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "doc_id": rows[2], "key": rows[0], "place": rows[3], "known": np.full(rows.shape[1], known)})

    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("key", "content", "doc_id", "place")])
        if not rows.shape[1]:
            continue
        opens = np.append(last is None or (rows[:2, 0] != last[:2]).any(), (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        first = np.maximum.accumulate(np.where(opens, np.arange(len(opens)), -1))
        first = np.where(first < 0, 0 if last is None else last[2], rows[2, first])
        known = rows[2] != first
        yield result(rows[:, known], True)
        firsts = np.concatenate([held, rows[:, ~known]], axis=1)
        if firsts.shape[1]:
            cuts = np.flatnonzero(np.append(True, firsts[0, 1:] != firsts[0, :-1]))
            ends = np.append(cuts[1:], firsts.shape[1])
            differ = firsts[1, cuts] != firsts[1, ends - 1]
            differ[0] |= several and firsts[0, 0] == last[0]
            yield result(firsts[:, np.repeat(differ, ends - cuts)], False)
            several = differ[-1]
            held = firsts[:, firsts.shape[1] if several else cuts[-1] :]
        last = np.array([*rows[:2, -1], first[-1]])


def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the stretches that must be compared: key, bytes, doc_id and where they start."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for at, texts in coded(batch):
            lists = batch.column("compare").slice(at, len(texts))
            owner, own = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
            start, stop = bounds(own.field("place").to_numpy())
            yield pa.RecordBatch.from_pydict({
                "key": own.field("key"), "doc_id": ids[at + owner], "start": start,
                "bytes": pa.array([texts[o][a:b] for o, a, b in zip(owner.tolist(), start.tolist(), stop.tolist())], pa.binary())})


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Rotations of the data in the order of their first 80 bytes.

    Sorted values hold a key and, in their last bits, the place it belongs to; that is much faster than sorting indexes."""
    n, size = len(data), 5
    bits, at = np.uint64(n.bit_length()), np.arange(n, dtype=np.uint64)
    if 3 * int(bits) > 64:
        raise ValueError(f"an index holds less than {1 << 21} bytes, not {n}")
    key = np.zeros(n, np.uint64)
    for k in range(size):
        key = (key << np.uint64(8)) | np.roll(data, -k)
    while True:
        ranked = np.sort((key << bits) | at)
        order = (ranked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        if size > LENGTH:
            return order
        ranked >>= bits
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
        key = (rank << bits) | np.roll(rank, -size)
        size *= 2


def shared_prefixes(data: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether each suffix shares at least ``length`` bytes with the one before it in the order.

    Intervals of the order hold the suffixes that begin with one string. Each step puts every byte found before
    them in front of that string. The end of a new interval is a place where the common prefix is
    exactly as long as the string before, if no shorter one was set there; only such intervals are extended.
    """
    n = len(data)
    before = data[order - 1]
    by_byte = np.argsort(before, kind="stable")
    moved = np.empty(n, np.int64)
    moved[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    preceding[by_byte[1:][same]] = by_byte[:-1][same]
    open_ends = np.ones(n + 1, bool)
    open_ends[0] = open_ends[n] = False
    left, right = np.zeros(1, np.int64), np.full(1, n)
    for step in range(length):
        width = right - left
        inside = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width - left, width)
        starts = np.sort(moved[inside[preceding[inside] < np.repeat(left, width)]])
        ends = np.sort(moved[inside[following[inside] >= np.repeat(right, width)]]) + 1
        new = open_ends[ends] if step else open_ends[ends] | (ends == n)
        open_ends[ends] = False
        left, right = starts[new], ends[new]
        if not len(left):
            break
    return open_ends[:n]


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by key: spans (doc_id, start, stop) of bytes in strings that an earlier document has.
    Stretches of a key too large for an index (large) pass through, with key and bytes."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        texts = rows.column("bytes").to_pylist()
        data = np.frombuffer(bytes([END]).join([*texts, b""]), np.uint8)
        sizes = np.array([len(t) for t in texts]) + 1
        owner = np.repeat(np.arange(len(texts)), sizes)
        offset = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[owner]
        ids = rows.column("doc_id").to_numpy()
        order = suffix_order(data)
        groups = np.flatnonzero(~shared_prefixes(data, order))
        whole = (offset + LENGTH < sizes[owner])[order]
        least = np.minimum.reduceat(np.where(whole, ids[owner[order]], np.iinfo(np.int64).max), groups)
        hit = np.zeros(len(data), bool)
        hit[order] = whole & (ids[owner[order]] > np.repeat(least, np.diff(np.append(groups, len(data)))))
        a, b = np.flatnonzero(hit & ~np.append(False, hit[:-1])), np.flatnonzero(hit & ~np.append(hit[1:], False))
        start = rows.column("start").to_numpy()[owner[a]] + offset[a]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[owner[a]]), pa.array(start), pa.array(start + b - a + LENGTH), pa.nulls(len(a), pa.int64()),
             pa.nulls(len(a), pa.binary())], names)

    names = ["doc_id", "start", "stop", "key", "bytes"]
    held, size = [], 0
    for batch in batches:
        large = batch.column("large").to_numpy(zero_copy_only=False)
        if large.any():
            rows = batch.filter(pa.array(large))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("start"), pa.nulls(len(rows), pa.int64()),
                                              rows.column("key"), rows.column("bytes")], names)
            batch = batch.filter(pa.array(~large))
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        keys = rows.column("key").to_numpy()
        cuts = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
        lengths = np.cumsum([0, *map(len, rows.column("bytes").to_pylist())])
        done = 0
        for a in cuts[:-1]:
            if size + lengths[a] - lengths[done] > SHARED_INDEX_BYTES and (a > 0 or held[-1].column("key")[-1].as_py() != keys[0]):
                yield spans(pa.concat_tables([*held, rows.slice(done, a - done)]))
                held, size, done = [], 0, a
        held.append(rows.slice(done))
        size += lengths[-1] - lengths[done]
    if held and sum(map(len, held)):
        yield spans(pa.concat_tables(held))


def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of stretches: key, string (its hash), doc_id and where it starts."""
    for batch in batches:
        keys, ids, starts = (batch.column(c).to_numpy() for c in ("key", "doc_id", "start"))
        at = 0
        for part in chunks(batch.column("bytes").to_pylist(), CHUNK_CHARS):
            sizes = np.array([len(x) for x in part])
            sums, down = prefix_sums(np.frombuffer(b"".join(part), np.uint8))
            n = sizes - LENGTH + 1
            owner = np.repeat(np.arange(len(part)), n)
            offset = np.arange(n.sum()) - (np.cumsum(n) - n)[owner]
            begin = (np.cumsum(sizes) - sizes)[owner] + offset
            found = mixed((sums[begin + LENGTH] - sums[begin]) * down[begin]).view(np.int64)
            owner += at
            yield pa.RecordBatch.from_pydict({"key": keys[owner], "string": found, "doc_id": ids[owner], "start": starts[owner] + offset})
            at += len(part)


def repeated_strings(pieces: DataFrame) -> DataFrame:
    """Spans (doc_id, start, stop) of the strings of stretches (key, doc_id, start, bytes) that an earlier document has."""
    every = pieces.select("key", "doc_id", "start", "bytes").mapInArrow(
        strings, "key bigint, string bigint, doc_id bigint, start bigint")
    firsts = (every.groupBy("key", "string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").drop("last"))
    return (every.join(firsts, ["key", "string"]).filter("doc_id > first")
            .select("doc_id", "start", (F.col("start") + LENGTH).alias("stop")))


def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated bytes, as sizes, number of removed runs and SHA-256 of the rest, and as bytes."""
    for batch in batches:
        for at, texts in coded(batch):
            data = np.frombuffer(b"".join(texts), np.uint8)
            ends = np.cumsum([len(t) for t in texts])
            first = np.append(0, ends[:-1])
            known, starts, stops = (batch.column(c).slice(at, len(texts)) for c in ("known", "starts", "stops"))
            edges = np.zeros(len(data) + 1, np.int64)
            for lists, (a, b) in ((known, bounds(known.flatten().to_numpy())),
                                  (starts, (starts.flatten().to_numpy(), stops.flatten().to_numpy()))):
                base = first[pc.list_parent_indices(lists).to_numpy()]
                edges += np.bincount(base + a, minlength=len(edges)) - np.bincount(base + b, minlength=len(edges))
            gone = np.cumsum(edges[:-1]) > 0
            opens = gone & ~np.append(False, gone[:-1])
            opens[first[first < ends]] = gone[first[first < ends]]
            removed, runs = (np.diff(np.append(0, np.cumsum(x))[np.append(0, ends)]) for x in (gone, opens))
            rest, left = data[~gone].tobytes(), np.cumsum(ends - first - removed).tolist()
            kept = [rest[a:b] for a, b in zip([0, *left], left)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(at, len(texts)), "n_bytes": ends - first, "n_removed": removed,
                "n_spans": runs, "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept], "kept": pa.array(kept, pa.binary())})


def without_repeats(documents: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and kept, the bytes that remain.

    A byte of the UTF-8 text goes if it lies in a 50-byte string that also starts in a document with a smaller doc_id.
    Strings are judged on the input, also where they overlap, and never cross documents. A null text is empty; doc_id
    must be unique and not null. What remains can begin or end inside a character, so it stays binary.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = (rows.mapInArrow(listed, "key bigint, content bigint, doc_id bigint, place bigint")
             .repartition("key").sortWithinPartitions("key", "content", "doc_id"))
    found = every.mapInArrow(repeated, "doc_id bigint, key bigint, place bigint, known boolean")
    lists = stored(found.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("known"), F.col("place"))).alias("known"),
        F.collect_list(F.when(~F.col("known"), F.struct("key", "place"))).alias("compare")))
    pieces = stored(
        rows.join(lists.filter(F.size("compare") > 0).select("doc_id", "compare"), "doc_id")
        .mapInArrow(extracted, "key bigint, doc_id bigint, start bigint, bytes binary").repartition("key")
        .withColumn("large", F.sum(F.length("bytes")).over(Window.partitionBy("key")) > index_bytes).sortWithinPartitions("key")
        .mapInArrow(compared, "doc_id bigint, start bigint, stop bigint, key bigint, bytes binary"))
    large = pieces.filter("bytes is not null").repartition("doc_id")
    spans = (pieces.filter("bytes is null").select("doc_id", "start", "stop").union(repeated_strings(large))
             .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))
    removed = lists.select("doc_id", "known").join(spans, "doc_id", "full")
    return rows.join(removed, "doc_id", "left").select("doc_id", "text", "known", "starts", "stops").mapInArrow(
        cleaned, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
