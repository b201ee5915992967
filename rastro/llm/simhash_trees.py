"""Link documents whose SimHash fingerprints differ in at most two bits.

Fingerprints are cut into ``BLOCKS`` blocks of bits. Two of them within the radius agree in all blocks but two, so each
fingerprint goes to one shard for every choice of blocks to leave out. A shard's members then differ in the bits left
out alone: it holds 2^16 different fingerprints at most, whatever the corpus holds. Within a shard they form a BK-tree, where
a child hangs on the edge of its distance to the parent. By the triangle inequality a search follows only edges
within the radius of its own distance to a node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastro.llm.components import components
from rastro.llm.tables import stored

RADIUS = 2
BLOCKS = 8
SHINGLE_WORDS = 3
SEED = 42
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: str | None) -> int:
    """The bits that are set in more than half of the hashes of a text's shingles; 0 without a word.

    Only A-Z are lower-cased. A text with fewer words than a shingle has one, all of them.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    digest, last = xxhash.xxh64_intdigest, ends[min(SHINGLE_WORDS, len(words)) - 1 :]
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(begins[:n].tolist(), last.tolist())), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, COUNTED):
        counts += np.unpackbits(hashes[k : k + COUNTED].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">u8")[0])


def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text) for text in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "print": prints.view(np.int64)})


class DistanceTree:
    """A BK-tree of integers under the Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Labels of the values within the radius."""
        waiting = [self.root] if self.root else []
        while waiting:
            other, label, children = waiting.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                yield label
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    waiting.append(children[edge])

    def add(self, value: int, label: int) -> None:
        """Hang a value that the tree does not hold yet below the last node on its path of equal distances."""
        node = (value, label, {})
        if self.root is None:
            self.root = node
            return
        at = self.root
        while (below := at[2].setdefault((value ^ at[0]).bit_count(), node)) is not node:
            at = below


def links_within(prints: list[int], ids: list[int]) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a shard that are near each other, directly or through others.

    A link between two that are joined already adds nothing and is left out, so a shard gives fewer links than it has members.
    """
    tree, group = DistanceTree(), list(range(len(prints)))

    def top(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    for k, value in enumerate(prints):
        for other in tree.near(value, RADIUS):
            a, b = top(k), top(other)
            if a != b:
                group[a] = b
                yield ids[k], ids[other]
        tree.add(value, k)


def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [link for members in batch.column("members").to_pylist()
                 for link in links_within([m["print"] & 0xFFFFFFFFFFFFFFFF for m in members], [m["first"] for m in members])]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def shard_keys() -> list[int]:
    """For each choice of ``RADIUS`` blocks, the bits outside them, as a signed mask."""
    block = (1 << 64 // BLOCKS) - 1
    kept = [~sum(block << 64 // BLOCKS * k for k in left_out) & 0xFFFFFFFFFFFFFFFF for left_out in combinations(range(BLOCKS), RADIUS)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in kept]


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links.

    Null and blank texts have the fingerprint zero and link with each other and with all that is near it. Documents with
    equal fingerprints are one class. doc_id must be unique.
    """
    prints = stored(documents.select("doc_id", "text").mapInArrow(fingerprinted, "doc_id bigint, print bigint"))
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    shards = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(mask).alias("bits"))
                       for k, mask in enumerate(shard_keys())])
    links = (classes.select("print", "first", F.explode(shards).alias("shard"))
             .groupBy("shard").agg(F.collect_list(F.struct("print", "first")).alias("members"))
             .filter(F.size("members") > 1).select("members").mapInArrow(searched, "a bigint, b bigint"))
    joined = components(links).select(F.col("id").alias("first"), "component")
    named = classes.join(joined, "first", "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each component, and all documents that link with none."""
    found = near_duplicates(documents).filter("component_id != doc_id").select("doc_id")
    return documents.join(found, "doc_id", "left_anti")
