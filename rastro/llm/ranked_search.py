"""Rank documents for queries through bit-sliced Bloom signatures.

The index holds documents in blocks. A block's signature is a bit matrix with a column for each document and a row (a
slice) for each hash value. Every term of a document sets ``HASHES`` bits of its column, and sets others for each power
of two that its number of occurrences reaches. The slices of a query's term, taken together with "and", mark at least
the documents that hold it, and bound how often they do. Weighted and summed over the query's terms they give each
document a score that is never below its own. Only documents whose bound reaches the last place of the best ones found
so far are scored exactly, from the term lists that the index keeps beside the signatures.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased; they are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rastro.llm.arrays import MARKS, chunks, mixed, word_hashes
from rastro.llm.tables import stored

BLOCK = 256
#: Documents are gathered up to so many terms, and then dealt to blocks by size, since a block's longest sets its height.
HELD_TERMS = 500_000
#: Bits of the largest signature of a block with more than eight documents.
MATRIX_BITS = 1 << 25
BITS_PER_KEY = 8
HASHES = 3
#: Queries that are searched together; more are searched in turns.
QUERIES_AT_ONCE = 1_000
BEST = 10

INDEX = ("doc_ids array<bigint>, n_terms array<bigint>, ends array<bigint>, terms array<bigint>, counts array<int>, "
         "height int, slices binary")


def slices_of(terms: np.ndarray, level: int, height: int) -> np.ndarray:
    """Slices of each term at a level: one column for each hash function."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(HASHES * level)
    return (mixed(terms[:, None] ^ mixed(seeds)[None, :]) % np.uint64(height)).astype(np.int64)


def signature(terms: np.ndarray, counts: np.ndarray, owners: np.ndarray, n: int, height: int) -> bytes:
    """The packed bit matrix of a block of n documents; level k holds the terms that occur 2^k times or more."""
    bits = np.zeros((height, -(-n // 8) * 8), bool)
    level = 0
    while len(terms):
        bits[slices_of(terms, level, height), owners[:, None]] = True
        level += 1
        often = counts >= 1 << level
        terms, counts, owners = terms[often], counts[often], owners[often]
    return np.packbits(bits, axis=1).tobytes()


def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the documents of a partition."""
    ids: list[int] = []
    lengths: list[int] = []
    lists: list[tuple[np.ndarray, np.ndarray]] = []

    def blocks() -> Iterator[pa.RecordBatch]:
        keys = np.array([np.sum(np.frexp(counts)[1]) for _, counts in lists], np.int64)
        order, at = np.argsort(-keys, kind="stable"), 0
        while at < len(order):
            height = int(max(64, BITS_PER_KEY * keys[order[at]]))
            rows = order[at : at + int(np.clip(MATRIX_BITS // height // 8 * 8, 8, BLOCK))]
            at += len(rows)
            sizes = np.array([len(lists[k][0]) for k in rows])
            terms, counts = (np.concatenate([lists[k][part] for k in rows]) for part in (0, 1))
            yield pa.RecordBatch.from_pydict({
                "doc_ids": pa.array([[ids[k] for k in rows]], pa.list_(pa.int64())),
                "n_terms": pa.array([[lengths[k] for k in rows]], pa.list_(pa.int64())),
                "ends": pa.array([np.cumsum(sizes)], pa.list_(pa.int64())),
                "terms": pa.array([terms.view(np.int64)], pa.list_(pa.int64())),
                "counts": pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
                "height": pa.array([height], pa.int32()),
                "slices": pa.array([signature(terms, counts, np.repeat(np.arange(len(rows)), sizes), len(rows), height)],
                                   pa.binary())})

    held = 0
    for batch in batches:
        own, at = batch.column("doc_id").to_pylist(), 0
        for part in chunks(batch.column("text").to_pylist()):
            hashes, begins = word_hashes(part, MARKS)
            for k, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
                if b > a:
                    ids.append(own[at + k])
                    lengths.append(b - a)
                    lists.append(np.unique(hashes[a:b], return_counts=True))
                    held += len(lists[-1][0])
            at += len(part)
            if held > HELD_TERMS:
                yield from blocks()
                ids.clear(), lengths.clear(), lists.clear()
                held = 0
    yield from blocks()


def build_index(documents: DataFrame) -> DataFrame:
    """The stored index of documents (doc_id, text); documents without a term are not in it."""
    return stored(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(indexed, INDEX))


class Queries:
    """Terms of a set of queries, with their weights once the corpus is counted."""

    def __init__(self, texts: list[str | None]):
        hashes, begins = word_hashes([t or "" for t in texts], MARKS)
        self.terms, flat = np.unique(hashes, return_inverse=True)
        counted = [np.unique(flat[a:b], return_counts=True) for a, b in zip(begins[:-1], begins[1:])]
        self.own = [terms for terms, _ in counted]
        self.repeats = [repeats for _, repeats in counted]
        self.weights = np.zeros(len(self.terms), np.int64)
        self.documents = self.words = 0

    def weigh(self, found: np.ndarray, documents: int, words: int) -> None:
        """Set the corpus counts: documents that hold each term, documents with a term, terms of all documents."""
        self.documents, self.words = documents, words
        self.weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * found + 1))).astype(np.int64)

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much a document's length counts against it: 100 for one of mean length."""
        return 25 + 75 * lengths * self.documents // self.words


def share(times: np.ndarray | int, damping: np.ndarray) -> np.ndarray:
    """Part of a term's weight, in millionths, that a document gets for holding it so often."""
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


def places(terms: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the others are among the sorted terms: their places there, and a mark for each of the others."""
    at = np.minimum(np.searchsorted(terms, others), len(terms) - 1)
    among = terms[at] == others
    return at[among], among


class Block:
    """One row of the index."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.ids, self.lengths, self.ends, terms, self.counts = (
            row[c].values.to_numpy() for c in ("doc_ids", "n_terms", "ends", "terms", "counts"))
        self.terms = terms.view(np.uint64)
        self.height = row["height"].as_py()
        self.slices = np.frombuffer(row["slices"].as_buffer(), np.uint8).reshape(self.height, -1)

    def bounds(self, queries: Queries) -> np.ndarray:
        """For each query and document a score that is not below the exact one."""
        damping = queries.damping(self.lengths)
        worth = np.zeros((len(queries.terms), len(self.ids)))
        rows, level, before = np.arange(len(queries.terms)), 0, np.zeros(len(self.ids), np.int64)
        marks = np.full((len(rows), self.slices.shape[1]), 255, np.uint8)
        while True:
            marks &= np.bitwise_and.reduce(self.slices[slices_of(queries.terms[rows], level, self.height)], axis=1)
            there = marks.any(axis=1)
            rows, marks = rows[there], marks[there]
            if not len(rows):
                break
            most = share((2 << level) - 1, damping)
            worth[rows] += np.unpackbits(marks, axis=1, count=len(self.ids)) * (most - before)
            before, level = most, level + 1
        worth *= queries.weights[:, None]
        return np.stack([repeats @ worth[terms] for terms, repeats in zip(queries.own, queries.repeats)])

    def scores(self, queries: Queries, asked: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a query and a document."""
        out = np.zeros(len(asked), np.int64)
        order = np.argsort(documents, kind="stable")
        damping = queries.damping(self.lengths)
        for group in np.split(order, np.flatnonzero(np.diff(documents[order])) + 1):
            if not len(group):
                continue
            document = documents[group[0]]
            part = slice(self.ends[document - 1] if document else 0, self.ends[document])
            at, asked_for = places(queries.terms, self.terms[part])
            worth = np.zeros(len(queries.terms), np.int64)
            worth[at] = queries.weights[at] * share(self.counts[part][asked_for].astype(np.int64), damping[document])
            out[group] = [queries.repeats[q] @ worth[queries.own[q]] for q in asked[group]]
        return out


def searcher(queries: Queries, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds each query's best documents among those of its blocks."""
    n = len(queries.own)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((3, 0), np.int64)
        least = np.ones(n, np.int64)

        def enter(block: Block, asked: np.ndarray, documents: np.ndarray) -> None:
            nonlocal found
            scores = block.scores(queries, asked, documents)
            found = np.concatenate([found, np.stack([asked, scores, block.ids[documents]])[:, scores > 0]], axis=1)
            found = found[:, np.lexsort((found[2], -found[1], found[0]))]
            rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
            found = found[:, rank < best]
            last = found[:, rank[rank < best] == best - 1]
            least[last[0]] = last[1]

        for batch in batches:
            for k in range(batch.num_rows):
                block = Block({c: batch.column(c)[k] for c in batch.schema.names})
                bounds = block.bounds(queries)
                likely = np.argsort(-bounds, axis=1)[:, :best]
                first = np.zeros(bounds.shape, bool)
                np.put_along_axis(first, likely, True, axis=1)
                enter(block, *np.nonzero(first & (bounds >= least[:, None])))
                enter(block, *np.nonzero(~first & (bounds >= least[:, None])))
        yield pa.RecordBatch.from_pydict({"query": found[0], "doc_id": found[2], "score": found[1]})

    return search


def holding(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that counts the documents holding each of the terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            own = batch.column("terms").flatten().to_numpy().view(np.uint64)
            total += np.bincount(places(terms, own)[0], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "n": total[held]})

    return count


def search(index: DataFrame, queries: DataFrame, best: int = BEST, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The best documents of each query (item_id, text): item_id, rank (from 1), doc_id, score.

    Scores are above 0, the highest first, equal ones by doc_id; a query gets fewer rows when fewer documents share a
    term with it, and none when its text is null or has no term. Of queries with the same item_id the one with the least
    text counts. A term that occurs in few documents weighs more, and long documents get less for each occurrence.
    """
    spark = index.sparkSession
    queries = queries.groupBy("item_id").agg(F.min("text").alias("text"))
    totals = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("n_terms", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    turns = max(1, -(-queries.count() // queries_at_once))
    ranked = None
    for turn in range(turns):
        rows = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).collect()
        asked = Queries([r["text"] for r in rows])
        names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(rows)],
                                      f"query bigint, item_id {queries.schema['item_id'].dataType.simpleString()}")
        if totals[0] and len(asked.terms):
            counts = np.zeros(len(asked.terms), np.int64)
            for r in index.select("terms").mapInArrow(holding(asked.terms), "term bigint, n bigint").groupBy("term").agg(
                    F.sum("n").alias("n")).collect():
                counts[r["term"]] = r["n"]
            asked.weigh(counts, *totals)
            found = index.mapInArrow(searcher(asked, best), "query bigint, doc_id bigint, score bigint")
        else:
            found = spark.createDataFrame([], "query bigint, doc_id bigint, score bigint")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        own = (found.withColumn("rank", place).filter(F.col("rank") <= best).join(F.broadcast(names), "query")
               .select("item_id", "rank", "doc_id", "score"))
        ranked = own if ranked is None else ranked.union(own)
    return ranked
