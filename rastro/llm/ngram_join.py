"""Link documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more.

Documents with equal sets are one class, and only its first document takes part. MinHash bands deal the classes to
groups: two sets at the threshold share a group with a probability of 1 - (1 - 0.75^3)^40, which misses
one pair in three billion. Within a group candidates come from a signature tree. A leaf is a document's bitmap of its
hashed shingles, an inner node holds the union of its children's bitmaps and the range of their set sizes. Two nodes are
walked down together, and dropped as soon as the most shingles that any two documents below them can share is too few.
Candidates are verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastro.llm.arrays import chunks, mixed, shingle_sets
from rastro.llm.components import components
from rastro.llm.tables import stored

MIN_PERCENT = 75
BANDS, BAND_ROWS = 40, 3
BITMAP_BYTES = 256
FANOUT = 8
#: Documents of a group that one task compares; a larger group is dealt out by pairs of such blocks.
BLOCK = 4_096
PAIRS_AT_ONCE = 1 << 12

_SEED = np.random.default_rng(75)
FACTORS = _SEED.integers(1, 1 << 32, (BANDS * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _SEED.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)
PLACES = _SEED.integers(1, 1 << 63, (1, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def band_keys(grams: np.ndarray) -> np.ndarray:
    """One group key for each band, from the least values of the shingles under as many hash functions as it has rows."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 4096):
        np.minimum(least, (short[None, k : k + 4096] * FACTORS + SHIFTS).min(axis=1), out=least)
    keys = (least.reshape(BANDS, BAND_ROWS).astype(np.uint64) * PLACES).sum(axis=1, dtype=np.uint64)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def bitmap(grams: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP_BYTES * 8, bool)
    bits[grams % np.uint64(BITMAP_BYTES * 8)] = True
    return np.packbits(bits)


def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, hash, group keys and bitmap of each text's shingle set."""
    for batch in batches:
        sizes, hashes, keys, maps = [], [], [], []
        for part in chunks(batch.column("text").to_pylist()):
            for grams in shingle_sets(part):
                sizes.append(len(grams))
                hashes.append(np.sum(mixed(grams), dtype=np.uint64).view(np.int64))
                keys.append(band_keys(grams) if len(grams) else np.zeros(0, np.int64))
                maps.append(bitmap(grams).tobytes())
        ends = np.cumsum([0, *map(len, keys)])
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
            "set_hash": pa.array(hashes, pa.int64()), "bitmap": pa.array(maps, pa.binary()),
            "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*keys, np.zeros(0, np.int64)]))})


def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column("doc_id").cast(pa.int64()), 0
        for part in chunks(batch.column("text").to_pylist()):
            sets = shingle_sets(part)
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids[at : at + len(part)],
                "grams": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                                                  np.concatenate(sets).view(np.int64))})
            at += len(part)


class SignatureTree:
    """Bitmaps, size ranges and classes of documents sorted by size, and of nodes of ``FANOUT`` children above them."""

    def __init__(self, sizes: np.ndarray, found: np.ndarray, bitmaps: np.ndarray):
        """found: the component of each document known so far; bitmaps: a row of 64-bit words for each."""
        spare = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, spare, found, found)]
        while len(self.levels[-1][0]) > 1:
            at = np.arange(0, len(self.levels[-1][0]), FANOUT)
            kinds = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum)
            self.levels.append(tuple(f.reduceat(x, at, axis=0) for f, x in zip(kinds, self.levels[-1])))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether documents below nodes a and b, of different components, can share enough shingles.

        Two sets share at most as many shingles as their bitmaps share bits, and those that share a bit with
        others of their own set.
        """
        bits, least, most, spare, low, high = self.levels[level]
        apart = (low[a] != high[b]) | (high[a] != low[b])
        needed = MIN_PERCENT * (least[a] + least[b])
        shared = np.minimum(np.minimum(most[a], most[b]),
                            np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b]))
        return apart & ((100 + MIN_PERCENT) * shared >= needed)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Candidate pairs of documents, each once, in parts."""
        waiting = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                waiting += [(level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]), (level, a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE])]
                continue
            keep = self.may_link(level, a, b)
            a, b = a[keep], b[keep]
            if not level:
                yield a[a != b], b[a != b]
            elif len(a):
                child = np.arange(FANOUT)
                a, b = np.broadcast_arrays((a[:, None] * FANOUT + child)[:, :, None], (b[:, None] * FANOUT + child)[:, None, :])
                a, b, n = a.ravel(), b.ravel(), len(self.levels[level - 1][0])
                inside = (a <= b) & (b < n)
                waiting.append((level - 1, a[inside], b[inside]))


def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of the groups in a partition sorted by group."""

    def candidates(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, sizes, found = (rows.column(c).to_numpy() for c in ("doc_id", "n_shingles", "component"))
        maps = np.frombuffer(b"".join(rows.column("bitmap").to_pylist()), np.uint64).reshape(len(ids), -1)
        for a, b in SignatureTree(sizes, found, maps).pairs():
            yield pa.RecordBatch.from_pydict({"a": np.maximum(ids[a], ids[b]), "b": np.minimum(ids[a], ids[b])})

    held: list[pa.Table] = []
    group = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        names = np.stack([rows.column(c).to_numpy() for c in ("key", "low", "high")], axis=1)
        cuts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1), len(names)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                if held and tuple(names[a]) != group:
                    yield from candidates(pa.concat_tables(held))
                    held = []
                group = tuple(names[a])
                held.append(rows.slice(a, b - a))
    if held:
        yield from candidates(pa.concat_tables(held))


def similar(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose whole sets are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = documents.join(ids, "doc_id", "left_semi").mapInArrow(shingled, "doc_id bigint, grams array<bigint>")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b")), "b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("grams_a") + F.size("grams_b")).alias("sizes"))
            .filter(f"100 * shared >= {MIN_PERCENT} * (sizes - shared)").select("a", "b"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable over links.

    A-Z are lower-cased; a text with fewer than five words has one shingle, all its words. A null or blank text has none
    and links with nothing. doc_id must be unique.

    Every document is first compared with the smallest doc_id of each of its groups, which joins most groups of
    copies, however large. The trees then look only for links between different components.
    """
    documents = documents.select("doc_id", "text")
    features = stored(documents.mapInArrow(
        featured, "doc_id bigint, n_shingles bigint, set_hash bigint, bitmap binary, keys array<bigint>"))
    classes = stored(features.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first")).filter("n_shingles > 0"))
    members = features.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keyed = members.select("doc_id", F.explode("keys").alias("key"))
    groups = stored(keyed.groupBy("key").agg(F.min("doc_id").alias("center"), F.count("key").alias("n")).filter("n > 1"))
    grouped = stored(keyed.join(groups, "key"))
    stars = stored(grouped.filter("doc_id > center").select(F.col("doc_id").alias("a"), F.col("center").alias("b")).distinct())
    links = stored(similar(stars, documents))

    known = stored(components(links))
    placed = (grouped.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    open_groups = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (placed.join(open_groups.select("key"), "key", "left_semi")
             .withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "component"))
    trees = (dealt.join(members.select("doc_id", "n_shingles", "bitmap"), "doc_id")
             .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "n_shingles", "doc_id"))
    found = stored(trees.mapInArrow(searched, "a bigint, b bigint").distinct().join(stars, ["a", "b"], "left_anti"))
    final = components(links.union(similar(found, documents)))

    named = (classes.join(stored(final).withColumnRenamed("id", "first"), "first", "left")
             .select("n_shingles", "set_hash", F.coalesce("component", "first").alias("component_id")))
    return (features.select("doc_id", "n_shingles", "set_hash").join(named, ["n_shingles", "set_hash"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each component, and all documents that link with none."""
    found = stored(near_duplicates(documents).filter("component_id != doc_id").select("doc_id"))
    return documents.join(found, "doc_id", "left_anti")
