"""Toxicity as an ordered severity, predicted by cumulative-link regression on the words of a text.

One weight per word is shared by all grades, and each grade has its own threshold:
P(grade <= k) = sigmoid(threshold[k] - sum of the weights of the words present).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rastro.llm.arrays import MARKS, chunks, word_hashes
from rastro.llm.tables import with_fields

BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000
STEM_BYTES = 5
#: A word has a weight if it is in so many sample texts, and its shares in toxic and other texts differ by so many standard errors.
MIN_TEXTS = 5
MIN_Z = 5.0
#: Marked words from which a toxic text counts as grade 1, 2 and 3.
GRADE_WORDS = (0, 3, 8)


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets of every word, of the whole word and of its stem, and the index of their text.

    Words are runs of letters and digits in lower case; a stem is the first bytes, which inflected words share."""
    lowered = [t.lower() for t in texts]
    hashes, at = word_hashes(lowered, MARKS)
    stems, _ = word_hashes(lowered, MARKS, STEM_BYTES)
    both = np.stack([hashes, stems + np.uint64(1)], axis=1).ravel()
    return (both % np.uint64(BUCKETS)).astype(np.int64), np.repeat(np.arange(len(texts)), 2 * np.diff(at))


@dataclass
class SeverityModel:
    """Weight of each word bucket and the thresholds between the grades, in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def strength(self, texts: list[str]) -> np.ndarray:
        buckets, owner = word_buckets(texts)
        used = np.flatnonzero(self.weights[buckets])
        pairs = np.unique(owner[used] * BUCKETS + buckets[used])
        return np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], len(texts))

    def above(self, texts: list[str]) -> np.ndarray:
        """P(grade > k) by text and k."""
        return 1 - sigmoid(self.thresholds[None, :] - self.strength(texts)[:, None])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def association(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """z score by bucket of the difference between its shares among toxic and other texts, given as distinct buckets."""
    inside, total = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for buckets, is_toxic in zip(texts, toxic):
        total[buckets] += 1
        if is_toxic:
            inside[buckets] += 1
    n, n_toxic = max(len(toxic), 2), min(max(toxic.sum(), 1), max(len(toxic), 2) - 1)
    share = total / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n) * (1 / n_toxic + 1 / (n - n_toxic)))
    return np.where(total >= MIN_TEXTS, (inside / n_toxic - (total - inside) / (n - n_toxic)) / spread, 0.0)


def severity_grades(marked: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from yes/no labels: 0 if not toxic, else 1 to 3 by how many strongly marked words the text holds."""
    return np.where(toxic, np.searchsorted(GRADE_WORDS, marked, side="right"), 0)


def fit_ordinal(owner: np.ndarray, columns: np.ndarray, n_columns: int, grades: np.ndarray, n_grades: int,
                steps: int = 400, rate: float = 0.1, ridge: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the greatest penalised likelihood, by gradient steps with adapted sizes."""
    n, cuts = max(len(grades), 1), n_grades - 1
    share = np.clip(np.array([(grades <= k).mean() if len(grades) else 0.5 for k in range(cuts)]), 0.5 / n, 1 - 0.5 / n)
    first = np.log(share / (1 - share))
    at = np.concatenate([np.zeros(n_columns), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(at), np.zeros_like(at)

    def thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([at[n_columns : n_columns + 1], np.exp(at[n_columns + 1 :])]))

    for step in range(1, steps + 1):
        cut = np.concatenate([[-np.inf], thresholds(), [np.inf]])
        strength = np.bincount(owner, at[:n_columns][columns], len(grades))
        high, low = sigmoid(cut[grades + 1] - strength), sigmoid(cut[grades] - strength)
        likely = np.maximum(high - low, 1e-12)
        by_cut = (np.bincount(grades + 1, high * (1 - high) / likely, n_grades + 1)
                  - np.bincount(grades, low * (1 - low) / likely, n_grades + 1))[1:n_grades]
        tail = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(columns, (high + low - 1)[owner], n_columns) / n - ridge * at[:n_columns],
                                tail[:1] / n, tail[1:] * np.exp(at[n_columns + 1 :]) / n])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        at += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return at[:n_columns], thresholds()


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Learn from at most ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    labels has (doc_id, toxic); rows with a null in either are left out, and of repeated ids the greatest label
    counts. Without labelled texts the model finds nothing toxic.
    """
    chosen = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in chunks(batch.column("text").to_pylist()):
                buckets, owner = word_buckets(part)
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                found += [np.unique(buckets[a:b]).astype(np.int32) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "buckets": pa.array(
                [x.tobytes() for x in found], pa.binary())})

    rows = (documents.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(featured, "toxic int, buckets binary").toArrow())
    toxic = rows["toxic"].to_numpy() > 0
    texts = [np.frombuffer(x.as_buffer(), np.int32) for x in rows["buckets"]]
    weights = np.zeros(BUCKETS)
    if not toxic.any():
        return SeverityModel(weights, np.full(len(GRADE_WORDS), 30.0))
    z = association(texts, toxic)
    used = np.flatnonzero(np.abs(z) > MIN_Z)
    texts = [buckets[np.abs(z[buckets]) > MIN_Z] for buckets in texts]
    grades = severity_grades(np.array([np.count_nonzero(z[buckets] > 0) for buckets in texts]), toxic)
    owner = np.repeat(np.arange(len(texts)), [len(buckets) for buckets in texts])
    weights[used], thresholds = fit_ordinal(owner, np.searchsorted(used, np.concatenate(texts)), len(used), grades,
                                            len(GRADE_WORDS) + 1)
    return SeverityModel(weights, thresholds)


def rate(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add severity (the expected grade, 0 to 3) and toxic (a grade over 0 is likelier than not) to each document.

    A null or empty text is rated by the thresholds alone. Existing columns with these names are replaced.
    """
    rows = documents.drop("severity", "toxic")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [shared.value.above(part) for part in chunks(batch.column("text").to_pylist())]
            above = np.concatenate([*above, np.zeros((0, len(GRADE_WORDS)))])
            yield pa.RecordBatch.from_pydict({
                **{f.name: batch.column(f.name) for f in batch.schema},
                "severity": pa.array(above.sum(axis=1)), "toxic": pa.array(above[:, 0] > 0.5)})

    return rows.mapInArrow(rated, with_fields(rows, severity=T.DoubleType(), toxic=T.BooleanType()))


def without_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Documents that are not toxic, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [shared.value.above(part)[:, 0] for part in chunks(batch.column("text").to_pylist())]
            yield batch.filter(pa.array(np.concatenate([*above, np.zeros(0)]) <= 0.5))

    return documents.mapInArrow(kept, documents.schema)
